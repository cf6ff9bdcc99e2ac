WITH counts AS (
    SELECT fold, feature, round(value, 9) AS level,
           count(value) FILTER (split_name = 'train') AS train,
           count(value) FILTER (split_name = 'validation') AS val
    FROM {{feature_values}} JOIN {{fold_assignment}} USING (race_id, horse_id)
    WHERE feature <> 'win'
    GROUP BY fold, feature, level
), gaps AS (
    SELECT *, sum(train) OVER so_far / nullif(sum(train) OVER whole, 0)
              - sum(val) OVER so_far / nullif(sum(val) OVER whole, 0) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY fold, feature), so_far AS (PARTITION BY fold, feature ORDER BY level)
)
SELECT fold, feature, sum(train)::BIGINT AS n_train, sum(val)::BIGINT AS n_val,
       sum(level * train) / nullif(n_train, 0) AS train_mean, sum(level * val) / nullif(n_val, 0) AS val_mean,
       max(abs(gap)) AS ks_distance
FROM gaps GROUP BY fold, feature
