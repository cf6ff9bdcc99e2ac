SELECT DISTINCT entity, entity_id, race_date, count(*) OVER recent AS runs_90d,
       coalesce(sum(win) OVER recent, 0)::BIGINT AS wins_90d, avg(win) OVER recent AS strike_rate
FROM {{runs_by_person}}
WINDOW recent AS (PARTITION BY entity, entity_id ORDER BY race_date
                  RANGE BETWEEN INTERVAL 90 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
