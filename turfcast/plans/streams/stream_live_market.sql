WITH latest AS (
    SELECT race_id, horse_id, quote_id, CASE WHEN isfinite(odds) AND odds > 0 THEN odds END AS odds
    FROM odds_quotes
    QUALIFY row_number() OVER (PARTITION BY race_id, horse_id ORDER BY quoted_at DESC, quote_id DESC) = 1
)
SELECT *, sum(1 / odds) OVER (PARTITION BY race_id) AS overround, 1 / odds / overround AS market_implied_prob
FROM latest
