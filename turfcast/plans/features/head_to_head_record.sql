WITH starts AS (
    SELECT race_id, horse_id, finish_position, min(race_date) OVER (PARTITION BY race_id) AS day
    FROM {{distinct_runners}}
), pairs AS (
    SELECT own.race_id, own.horse_id, own.day, rival.horse_id AS rival_id,
           rival.finish_position::BIGINT - own.finish_position AS margin
    FROM starts own LEFT JOIN starts rival ON rival.race_id = own.race_id AND rival.horse_id <> own.horse_id
)
SELECT today.race_id, today.horse_id, count(DISTINCT past.rival_id) AS n_rivals_met, count(past.margin) AS n_meetings,
       count(*) FILTER (past.margin > 0) AS n_ahead, count(*) FILTER (past.margin < 0) AS n_behind
FROM pairs today
LEFT JOIN (SELECT * FROM pairs WHERE margin IS NOT NULL) past
       ON past.horse_id = today.horse_id AND past.rival_id = today.rival_id AND past.day < today.day
GROUP BY today.race_id, today.horse_id
