WITH cells AS (
    SELECT feature, round(value, 9) AS level, win, market_implied_prob
    FROM {{feature_values}} JOIN {{priced_runners}} USING (race_id, horse_id)
    WHERE feature <> 'win' AND value IS NOT NULL AND market_implied_prob IS NOT NULL
), deciles AS (
    SELECT feature, [sorted[1 + k * (len(sorted) - 1) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(level ORDER BY level) AS sorted FROM cells GROUP BY feature)
)
SELECT feature, len([edge FOR edge IN edges IF edge < level])::INT AS bin, min(level) AS lowest, max(level) AS highest,
       count(*) AS n, sum(win)::BIGINT AS wins, sum(market_implied_prob) AS expected_wins,
       wins / expected_wins AS actual_to_expected
FROM cells JOIN deciles USING (feature)
GROUP BY feature, bin
