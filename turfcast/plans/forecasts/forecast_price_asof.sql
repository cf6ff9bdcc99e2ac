WITH quotes AS (
    SELECT *,
           {'at': quoted_at, 'id': quote_id, 'odds': CASE WHEN isfinite(odds) AND odds > 0 THEN odds END} AS quote
    FROM odds_quotes
), looked_up AS (
    SELECT model_name, race_id, horse_id, prob,
           max(quote) FILTER (quoted_at <= issued_at) AS at_issue, max(quote) AS latest
    FROM forecasts JOIN quotes USING (race_id, horse_id)
    WHERE prob BETWEEN 0 AND 1
    GROUP BY ALL
)
SELECT model_name, race_id, horse_id, at_issue.id AS quote_id, at_issue.odds AS odds_at_issue, latest.odds AS last_odds,
       prob * odds_at_issue AS expected_return, odds_at_issue / last_odds AS price_ratio
FROM looked_up
