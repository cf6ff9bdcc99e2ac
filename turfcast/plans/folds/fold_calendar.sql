SELECT fold, train_cutoff, val_start, val_end,
       count(*) FILTER (race_date < train_cutoff) AS n_train,
       count(*) FILTER (race_date >= train_cutoff AND race_date < val_start) AS n_gap,
       count(*) FILTER (race_date >= val_start) AS n_val
FROM {{fold_dates}} JOIN {{distinct_runners}} ON race_date < val_end
GROUP BY ALL
