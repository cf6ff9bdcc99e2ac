SELECT race_id, horse_id, count(weight) OVER race AS n_scored, weight / sum(weight) OVER race AS win_prob
FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY race_id)) AS weight FROM {{finite_scores}})
WINDOW race AS (PARTITION BY race_id)
