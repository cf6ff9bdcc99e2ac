SELECT model_name, fold, train_cutoff::VARCHAR AS train_cutoff, val_start::VARCHAR AS val_start,
       val_end::VARCHAR AS val_end, n_train, count(*) AS n_val,
       round(avg(model_loss) + 1e-12, 4) AS model_log_loss, round(avg(market_loss) + 1e-12, 4) AS market_log_loss,
       round(avg(model_error) + 1e-12, 4) AS model_brier, round(avg(market_error) + 1e-12, 4) AS market_brier
FROM {{settled_forecasts}} JOIN {{fold_calendar}} ON race_date >= val_start AND race_date < val_end
WHERE market_implied_prob IS NOT NULL
GROUP BY ALL
