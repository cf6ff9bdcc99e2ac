WITH served AS (
    SELECT * FROM {{entry_features}}
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (race_id, horse_id, race_date))))
), compared AS (
    SELECT feature, abs(served.value - trained.value) AS shift,
           (served.value IS NULL) <> (trained.value IS NULL) AS flipped
    FROM served JOIN {{feature_values}} trained USING (race_id, horse_id, feature)
)
SELECT feature, count(*) AS n_rows, count(*) FILTER (shift > 1e-9 OR flipped) AS n_changed,
       coalesce(max(shift) FILTER (shift > 1e-9), 0) AS max_change
FROM compared GROUP BY feature
