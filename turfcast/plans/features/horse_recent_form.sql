SELECT race_id, horse_id,
       avg(win) OVER last_ten AS horse_win_rate_last10,
       avg(place) OVER last_ten AS horse_place_rate_last10,
       avg(finish_position) OVER last_ten AS horse_avg_finish_last10,
       row_number() OVER career - 1 AS horse_starts_count,
       (race_date - lag(race_date) OVER career)::INT AS days_since_last_run
FROM {{distinct_runners}}
WINDOW career AS (PARTITION BY horse_id ORDER BY race_date, race_id),
       last_ten AS (PARTITION BY horse_id ORDER BY race_date, race_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
