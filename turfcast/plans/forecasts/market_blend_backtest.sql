WITH blends AS (
    SELECT *, least(greatest(weight * prob + (1 - weight) * market_implied_prob, 0.01), 0.99) AS blend,
           -ln(if(win = 1, blend, 1 - blend)) AS loss
    FROM (SELECT *, unnest(range(11)) / 10 AS weight FROM {{settled_forecasts}} WHERE market_implied_prob IS NOT NULL)
), tried AS (
    SELECT model_name, fold, weight,
           count(*) FILTER (race_date < train_cutoff) AS n_train, count(*) FILTER (race_date >= val_start) AS n_val,
           avg(loss) FILTER (race_date < train_cutoff) AS training_loss,
           avg(loss) FILTER (race_date >= val_start) AS blend_log_loss,
           avg(market_loss) FILTER (race_date >= val_start) AS market_log_loss,
           min(training_loss) OVER (PARTITION BY model_name, fold) AS lowest
    FROM blends JOIN {{fold_dates}} ON race_date < val_end
    GROUP BY model_name, fold, weight HAVING n_train > 0 AND n_val > 0
)
SELECT model_name, fold, n_train, n_val, weight, blend_log_loss, market_log_loss
FROM tried WHERE training_loss <= lowest + 1e-12
QUALIFY weight = min(weight) OVER (PARTITION BY model_name, fold)
