WITH starts AS (SELECT *, nullif(split_part(going, ' ', 1), '') AS ground FROM {{distinct_runners}})
SELECT runner.race_id, runner.horse_id,
       count(*) FILTER (past.distance_f = runner.distance_f) AS distance_starts,
       avg(past.win) FILTER (past.distance_f = runner.distance_f) AS distance_win_rate,
       count(*) FILTER (past.track = runner.track) AS track_starts,
       avg(past.win) FILTER (past.track = runner.track) AS track_win_rate,
       count(*) FILTER (past.ground = runner.ground) AS ground_starts,
       avg(past.win) FILTER (past.ground = runner.ground) AS ground_win_rate
FROM starts runner
LEFT JOIN starts past
       ON past.horse_id = runner.horse_id AND (past.race_date, past.race_id) < (runner.race_date, runner.race_id)
GROUP BY runner.race_id, runner.horse_id
