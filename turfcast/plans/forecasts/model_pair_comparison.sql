WITH matches AS {{settled_forecasts}}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_runners, count(DISTINCT race_id) AS n_races,
       avg(a.model_loss) AS log_loss_a, avg(b.model_loss) AS log_loss_b,
       avg(a.model_error) AS brier_a, avg(b.model_error) AS brier_b,
       count(*) FILTER (if(win = 1, a.prob > b.prob, a.prob < b.prob)) AS n_a_closer,
       count(*) FILTER (if(win = 1, a.prob < b.prob, a.prob > b.prob)) AS n_b_closer
FROM matches a JOIN matches b USING (race_id, horse_id, win)
WHERE a.model_name < b.model_name
GROUP BY model_a, model_b
