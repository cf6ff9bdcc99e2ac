SELECT (SELECT count(*) FROM runners) AS n_raw_rows, count(*) AS n_rows,
       count(DISTINCT race_id) AS n_races, count(DISTINCT horse_id) AS n_horses,
       count(DISTINCT jockey_id) AS n_jockeys, count(DISTINCT trainer_id) AS n_trainers,
       min(race_date) AS first_date, max(race_date) AS last_date,
       avg(win) AS win_rate, avg(field_size) AS mean_field_size
FROM {{distinct_runners}}
