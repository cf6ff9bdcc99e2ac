WITH runs AS (
    SELECT *, race_date - DATE '1970-01-01' AS day,
           CASE WHEN jockey_id IS NOT NULL THEN win END AS jockey_win,
           CASE WHEN trainer_id IS NOT NULL THEN win END AS trainer_win,
           CASE WHEN jockey_id IS NOT NULL AND trainer_id IS NOT NULL THEN win END AS pair_win
    FROM {{distinct_runners}}
)
SELECT race_id, horse_id,
       coalesce(avg(jockey_win) OVER (jockey RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING), 0) AS jockey_rate_14d,
       coalesce(avg(jockey_win) OVER (jockey RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING), 0) AS jockey_rate_90d,
       coalesce(avg(jockey_win) OVER (jockey RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING), 0) AS jockey_rate_365d,
       coalesce(avg(trainer_win) OVER (trainer RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING), 0) AS trainer_rate_14d,
       coalesce(avg(trainer_win) OVER (trainer RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING), 0) AS trainer_rate_90d,
       coalesce(avg(trainer_win) OVER (trainer RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING), 0) AS trainer_rate_365d,
       coalesce(avg(pair_win) OVER (pair RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING), 0) AS pair_rate_14d,
       coalesce(avg(pair_win) OVER (pair RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING), 0) AS pair_rate_90d,
       coalesce(avg(pair_win) OVER (pair RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING), 0) AS pair_rate_365d
FROM runs
WINDOW jockey AS (PARTITION BY jockey_id ORDER BY day),
       trainer AS (PARTITION BY trainer_id ORDER BY day),
       pair AS (PARTITION BY jockey_id, trainer_id ORDER BY day)
