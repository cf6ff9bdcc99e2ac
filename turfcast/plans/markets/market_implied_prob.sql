SELECT race_id, horse_id, 1 / sp_odds AS raw_prob, overround, market_implied_prob, clipped_prob
FROM {{market_errors}}
