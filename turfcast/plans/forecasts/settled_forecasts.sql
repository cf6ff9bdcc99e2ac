-- Each usable forecast with its runner's result, the market's errors and its own.
SELECT *,
       -ln(least(greatest(if(win = 1, prob, 1 - prob), pow(2, -52)), 1 - pow(2, -52))) AS model_loss,
       (prob - win) ^ 2 AS model_error
FROM (SELECT DISTINCT * FROM forecasts WHERE prob BETWEEN 0 AND 1)
JOIN {{market_errors}} USING (race_id, horse_id)
