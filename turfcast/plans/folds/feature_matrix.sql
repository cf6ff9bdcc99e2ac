SELECT race_id, horse_id, split_name,
       horse_win_rate_last10, horse_place_rate_last10, horse_avg_finish_last10,
       horse_starts_count::DOUBLE AS horse_starts_count, horse_distance_win_rate, horse_track_win_rate,
       jockey_strike_rate_90d, trainer_strike_rate_90d, days_since_last_run,
       if(isnan(weight_carried), NULL, weight_carried) AS weight_carried, barrier::DOUBLE AS barrier,
       field_size::DOUBLE AS field_size, age::DOUBLE AS age, race_class::DOUBLE AS race_class,
       distance_f::DOUBLE AS distance_f, market_implied_prob, win
FROM {{feature_table}} JOIN {{fold_assignment}} USING (race_id, horse_id)
QUALIFY fold = max(fold) OVER ()
