SELECT fold, val_start, val_end, count(*) AS n_val, count(clipped_prob) AS n_priced,
       round(avg(market_loss) + 1e-12, 4) AS market_log_loss, round(avg(market_error) + 1e-12, 4) AS market_brier
FROM {{fold_dates}} JOIN {{market_errors}} ON race_date >= val_start AND race_date < val_end
GROUP BY ALL
