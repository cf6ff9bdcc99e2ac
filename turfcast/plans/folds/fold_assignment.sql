SELECT fold, race_id, horse_id, race_date, if(race_date < train_cutoff, 'train', 'validation') AS split_name
FROM {{fold_calendar}} JOIN {{distinct_runners}} ON race_date < val_end
WHERE n_val > 0 AND (race_date < train_cutoff OR race_date >= val_start)
