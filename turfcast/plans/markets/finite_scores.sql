-- One row per rated runner, with scores that are not finite blanked.
SELECT DISTINCT race_id, horse_id, CASE WHEN isfinite(score) THEN score END AS score FROM ratings
