SELECT train_months, fold_months, gap_days, fold, val_start, val_end,
       count(*) FILTER (race_date < train_cutoff) AS n_train,
       count(*) FILTER (race_date >= val_start) AS n_val,
       avg(market_loss) FILTER (race_date >= val_start) AS market_log_loss
FROM {{scheme_fold_dates}} JOIN {{market_errors}} ON race_date < val_end
GROUP BY ALL HAVING n_val > 0
