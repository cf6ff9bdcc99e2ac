SELECT entity, entity_id, as_of, count(*) AS runs_90d, sum(win)::BIGINT AS wins_90d, avg(win) AS strike_rate
FROM (SELECT *, (SELECT max(race_date) + 1 FROM runners) AS as_of FROM {{runs_by_person}})
WHERE as_of - race_date <= 90
GROUP BY entity, entity_id, as_of
