WITH cells AS (
    SELECT column_name, cell,
           CASE WHEN column_name IN ('track', 'going') THEN cell = '' OR cell LIKE ' %' OR cell LIKE '% '
                WHEN column_name IN ('win', 'place') THEN cell NOT IN ('0', '1')
                WHEN column_name = 'race_date' OR ends_with(column_name, '_id') THEN false
                ELSE NOT isfinite(try_cast(cell AS DOUBLE)) OR try_cast(cell AS DOUBLE) <= 0 END AS invalid
    FROM (SELECT COLUMNS(*)::VARCHAR FROM runners) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS n_rows,
       count(*) - (SELECT count(DISTINCT (race_id, horse_id)) FROM runners) AS n_repeats,
       count(*) - count(cell) AS n_null,
       count(cell) FILTER (invalid) AS n_invalid,
       count(DISTINCT cell) FILTER (NOT invalid) AS n_distinct
FROM cells GROUP BY column_name
