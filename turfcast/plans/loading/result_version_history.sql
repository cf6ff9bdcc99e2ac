WITH given AS (
    SELECT DISTINCT *, false AS voided FROM runners
    UNION ALL BY NAME
    SELECT DISTINCT * FROM result_updates
),
cleaned AS (
    SELECT * REPLACE (if(isnan(weight_carried), NULL, weight_carried) AS weight_carried,
                      if(isnan(sp_odds), NULL, sp_odds) AS sp_odds)
    FROM given
),
versions AS (
    SELECT *, (race_date, track, distance_f, going, race_class, field_size, jockey_id, trainer_id, age,
               weight_carried, barrier, finish_position, win, place, sp_odds) AS content
    FROM cleaned
)
SELECT * EXCLUDE (voided, update_id, published_at, content),
       (row_number() OVER runner)::INT AS version_no,
       update_id,
       CASE WHEN update_id IS NULL THEN 'original'
            WHEN voided THEN 'void'
            WHEN lag(voided, 1, true) OVER runner THEN 'insert'
            WHEN lag(content) OVER runner IS NOT DISTINCT FROM content THEN 'unchanged'
            ELSE 'correction' END AS change_type,
       published_at AS known_from,
       min(published_at) OVER (runner ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS known_until
FROM versions
WINDOW runner AS (PARTITION BY race_id, horse_id ORDER BY update_id NULLS FIRST)
