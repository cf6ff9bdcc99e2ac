WITH rates AS (
    SELECT * FROM (
        SELECT 'horse' AS entity, win,
               avg(win) OVER (career ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS "3",
               avg(win) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS "5",
               avg(win) OVER (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS "10",
               avg(win) OVER (career ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS "20"
        FROM {{distinct_runners}}
        WINDOW career AS (PARTITION BY horse_id ORDER BY race_date, race_id)
    ) UNPIVOT INCLUDE NULLS (rate FOR span IN ("3", "5", "10", "20"))
    UNION ALL
    SELECT * FROM (
        SELECT entity, win,
               avg(win) OVER (diary RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING) AS "14",
               avg(win) OVER (diary RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING) AS "30",
               avg(win) OVER (diary RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING) AS "90",
               avg(win) OVER (diary RANGE BETWEEN 365 PRECEDING AND 1 PRECEDING) AS "365"
        FROM {{runs_by_person}}
        WINDOW diary AS (PARTITION BY entity, entity_id ORDER BY race_date - DATE '1970-01-01')
    ) UNPIVOT INCLUDE NULLS (rate FOR span IN ("14", "30", "90", "365"))
)
SELECT entity, span::INT AS span, count(rate) AS n, avg(rate) AS mean_rate,
       nullif(corr(rate, win), 'NaN'::DOUBLE) AS correlation
FROM rates GROUP BY entity, span
