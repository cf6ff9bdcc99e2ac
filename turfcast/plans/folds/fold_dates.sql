-- The folds of the default scheme.
SELECT fold, train_cutoff, val_start, val_end
FROM {{scheme_fold_dates}}
WHERE train_months = 12 AND fold_months = 3 AND gap_days = 7
