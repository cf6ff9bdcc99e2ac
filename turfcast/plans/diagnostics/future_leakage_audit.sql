WITH last_fold AS (SELECT max(train_cutoff) AS cutoff FROM {{fold_dates}}),
     known_then AS (SELECT * FROM runners WHERE race_date < (SELECT cutoff FROM last_fold)),
     compared AS (
         SELECT feature, abs(early.value - late.value) AS shift,
                (early.value IS NULL) <> (late.value IS NULL) AS flipped
         FROM (WITH runners AS (SELECT * FROM known_then) SELECT * FROM {{feature_values}}) early
         JOIN {{feature_values}} late USING (race_id, horse_id, feature)
         WHERE feature NOT IN ('weight_carried', 'barrier', 'field_size', 'age', 'race_class', 'distance_f', 'win')
     )
SELECT feature, (SELECT cutoff FROM last_fold) AS train_cutoff, count(*) AS n_rows,
       count(*) FILTER (shift > 1e-9 OR flipped) AS n_changed,
       coalesce(max(shift) FILTER (shift > 1e-9), 0) AS max_change
FROM compared GROUP BY feature
