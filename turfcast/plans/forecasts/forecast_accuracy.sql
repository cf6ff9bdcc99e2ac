SELECT model_name, count(*) AS n_forecasts,
       count(*) - count(*) FILTER (made.prob BETWEEN 0 AND 1) AS n_invalid,
       count(*) FILTER (made.prob BETWEEN 0 AND 1) - count(win) AS n_unmatched,
       count(win) AS n_scored, avg(model_loss) AS log_loss, avg(model_error) AS brier
FROM (SELECT DISTINCT * FROM forecasts) made LEFT JOIN {{settled_forecasts}} USING (model_name, race_id, horse_id)
GROUP BY model_name
