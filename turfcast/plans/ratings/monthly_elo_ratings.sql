WITH RECURSIVE finishers AS (
    SELECT race_id, horse_id, finish_position,
           date_trunc('month', min(race_date) OVER race)::DATE AS month_start, count(*) OVER race - 1 AS n_rivals
    FROM {{distinct_runners}}
    WHERE finish_position IS NOT NULL
    WINDOW race AS (PARTITION BY race_id)
    QUALIFY n_rivals > 0
), history (horse_id, month_start, n_races, rating_before, rating_after) AS (
    SELECT DISTINCT horse_id, (min(month_start) OVER () - INTERVAL 1 MONTH)::DATE, 0::BIGINT, 1500::DOUBLE, 1500::DOUBLE
    FROM finishers
    UNION ALL (
        WITH opening AS (
            SELECT horse_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, rating_after AS rating
            FROM history WHERE month_start < (SELECT max(month_start) FROM finishers)
        ), rated AS (
            SELECT * FROM opening LEFT JOIN finishers USING (horse_id, month_start)
        )
        SELECT own.horse_id, own.month_start, count(DISTINCT own.race_id), own.rating,
               own.rating + coalesce(sum(32 / own.n_rivals * (
                   (1 + sign(rival.finish_position - own.finish_position)) / 2
                   - 1 / (1 + pow(10, (rival.rating - own.rating) / 400)))), 0)
        FROM rated own LEFT JOIN rated rival ON rival.race_id = own.race_id AND rival.horse_id <> own.horse_id
        GROUP BY own.horse_id, own.month_start, own.rating
    )
)
SELECT * FROM history WHERE n_races > 0
