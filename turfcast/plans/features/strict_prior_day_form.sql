WITH starts AS {{distinct_runners}}, history AS (
    SELECT runner.race_id, runner.horse_id, runner.race_date, past.race_date AS past_date,
           past.win, past.place, past.finish_position,
           row_number() OVER (PARTITION BY runner.race_id, runner.horse_id
                              ORDER BY past.race_date DESC, past.race_id DESC) <= 10 AS recent
    FROM starts runner LEFT JOIN starts past ON past.horse_id = runner.horse_id AND past.race_date < runner.race_date
)
SELECT race_id, horse_id,
       avg(win) FILTER (recent) AS horse_win_rate_last10,
       avg(place) FILTER (recent) AS horse_place_rate_last10,
       avg(finish_position) FILTER (recent) AS horse_avg_finish_last10,
       count(past_date) AS horse_starts_count,
       (race_date - max(past_date))::INT AS days_since_last_run,
       row_number() OVER (PARTITION BY horse_id, race_date ORDER BY race_id) - 1 AS same_day_starts
FROM history GROUP BY race_id, horse_id, race_date
