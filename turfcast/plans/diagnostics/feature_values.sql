-- The model's inputs and the label with one row per runner and column; values that are not finite are null.
SELECT race_id, horse_id, race_date, feature, CASE WHEN isfinite(cell) THEN cell END AS value
FROM (
    SELECT race_id, horse_id, race_date,
           COLUMNS(* EXCLUDE (race_id, horse_id, race_date, track, going, jockey_id, trainer_id,
                              finish_position, place, sp_odds))::DOUBLE
    FROM {{feature_table}}
) UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (race_id, horse_id, race_date))))
