WITH rated AS (
    SELECT race_id, horse_id, coalesce(horse_place_rate_last10, 0) AS form, horse_starts_count = 0 AS debut
    FROM {{horse_recent_form}}
)
SELECT runner.race_id, runner.horse_id, runner.form,
       (1 + count(*) FILTER (rival.form > runner.form + 1e-12))::INT AS form_rank,
       avg(rival.form) AS rivals_mean_form, max(rival.form) AS rivals_best_form,
       count(*) FILTER (rival.debut) AS n_debut_rivals
FROM rated runner LEFT JOIN rated rival ON rival.race_id = runner.race_id AND rival.horse_id <> runner.horse_id
GROUP BY runner.race_id, runner.horse_id, runner.form
