SELECT horse_id, count(*) AS starts, sum(win)::BIGINT AS wins,
       max(race_date) AS last_race_date, max(race_id) FILTER (starts_ago = 1) AS last_race_id,
       avg(win) FILTER (starts_ago <= 10) AS win_rate_last10,
       avg(place) FILTER (starts_ago <= 10) AS place_rate_last10,
       avg(finish_position) FILTER (starts_ago <= 10) AS avg_finish_last10
FROM (
    SELECT *, row_number() OVER (PARTITION BY horse_id ORDER BY race_date DESC, race_id DESC) AS starts_ago
    FROM {{distinct_runners}}
)
GROUP BY horse_id
