WITH starts AS {{distinct_runners}}, entries AS (
    SELECT DISTINCT *, CASE WHEN isfinite(sp_odds) AND sp_odds > 0 THEN 1 / sp_odds END AS chance FROM race_entries
), history AS (
    SELECT entry.race_id, entry.horse_id, past.race_date AS past_date, win, place, finish_position,
           past.distance_f = entry.distance_f AS same_distance, past.track = entry.track AS same_track,
           row_number() OVER (PARTITION BY entry.race_id, entry.horse_id
                              ORDER BY past.race_date DESC, past.race_id DESC) <= 10 AS recent
    FROM entries entry LEFT JOIN starts past ON past.horse_id = entry.horse_id AND past.race_date < entry.race_date
), form AS (
    SELECT race_id, horse_id, max(past_date) AS last_run,
           coalesce(avg(win) FILTER (recent), 0) AS horse_win_rate_last10,
           coalesce(avg(place) FILTER (recent), 0) AS horse_place_rate_last10,
           coalesce(avg(finish_position) FILTER (recent),
                    (SELECT avg(field_size) / 2 FROM starts)) AS horse_avg_finish_last10,
           count(past_date) AS horse_starts_count,
           coalesce(avg(win) FILTER (same_distance), 0) AS horse_distance_win_rate,
           coalesce(avg(win) FILTER (same_track), 0) AS horse_track_win_rate
    FROM history GROUP BY race_id, horse_id
)
SELECT race_id, horse_id, race_date, form.* EXCLUDE (race_id, horse_id, last_run),
       coalesce(race_date - last_run, 90)::DOUBLE AS days_since_last_run,
       (SELECT coalesce(avg(win), 0) FROM starts past
        WHERE past.jockey_id = entry.jockey_id
          AND entry.race_date - past.race_date BETWEEN 1 AND 90) AS jockey_strike_rate_90d,
       (SELECT coalesce(avg(win), 0) FROM starts past
        WHERE past.trainer_id = entry.trainer_id
          AND entry.race_date - past.race_date BETWEEN 1 AND 90) AS trainer_strike_rate_90d,
       chance / sum(chance) OVER (PARTITION BY race_id) AS market_implied_prob
FROM entries entry JOIN form USING (race_id, horse_id)
