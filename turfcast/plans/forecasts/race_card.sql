SELECT model_name, race_id,
       row_number() OVER (PARTITION BY model_name, race_id ORDER BY predicted_prob DESC, horse_id)::INT AS card_rank,
       horse_id, predicted_prob, fair_odds, market_implied_prob, sp_odds, finish_position, win
FROM {{prediction_table}}
QUALIFY race_id = first(race_id) OVER (PARTITION BY model_name ORDER BY race_date, race_id)
