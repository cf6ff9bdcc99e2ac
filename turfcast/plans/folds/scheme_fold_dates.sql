-- The folds of each of the 18 schemes that are compared.
WITH RECURSIVE schemes AS (
    SELECT *, unnest([0, 7]) AS gap_days
    FROM (SELECT *, unnest([1, 3, 6]) AS fold_months FROM (SELECT unnest([6, 12, 24]) AS train_months))
), cutoffs AS (
    SELECT *, 1 AS fold, ((SELECT min(race_date) FROM runners) + to_months(train_months))::DATE AS train_cutoff
    FROM schemes
    UNION ALL
    SELECT train_months, fold_months, gap_days, fold + 1, (train_cutoff + gap_days + to_months(fold_months))::DATE
    FROM cutoffs WHERE train_cutoff <= (SELECT max(race_date) FROM runners)
)
SELECT *, train_cutoff + gap_days AS val_start, (val_start + to_months(fold_months))::DATE AS val_end
FROM cutoffs
WHERE val_end <= (SELECT max(race_date) + 1 FROM runners)
