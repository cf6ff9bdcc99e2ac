WITH races AS (
    SELECT race_id, sum(copies - 1)::BIGINT AS n_repeats, count(*) AS n_runners, max(field_size) AS declared,
           count(*) FILTER (win = 1) AS n_winners,
           count(*) - count(finish_position) AS n_unfinished,
           count(*) - count(*) FILTER (isfinite(sp_odds) AND sp_odds > 0) AS n_unpriced,
           count(barrier) - count(DISTINCT barrier) AS n_shared_barriers,
           count(*) FILTER ((win = 1) <> coalesce(finish_position = 1, false)
                            OR (place = 1) <> coalesce(finish_position <= 3, false)) AS n_bad_flags
    FROM (SELECT *, count(*) AS copies FROM runners GROUP BY ALL)
    GROUP BY race_id
)
SELECT *, n_runners = declared AND n_winners = 1
          AND n_unpriced = 0 AND n_shared_barriers = 0 AND n_bad_flags = 0 AS sound
FROM races
