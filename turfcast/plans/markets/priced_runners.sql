-- One row per runner, with unusable odds blanked and the margin-free market probability.
WITH cleaned AS (
    SELECT * REPLACE (CASE WHEN isfinite(sp_odds) AND sp_odds > 0 THEN sp_odds END AS sp_odds)
    FROM {{distinct_runners}}
)
SELECT *, sum(1 / sp_odds) OVER race AS overround, 1 / sp_odds / sum(1 / sp_odds) OVER race AS market_implied_prob
FROM cleaned
WINDOW race AS (PARTITION BY race_id)
