-- One row per runner with the ten features, null where history is missing.
WITH rates AS {{daily_strike_rates}}
SELECT runner.* EXCLUDE (overround, market_implied_prob),
       horse_win_rate_last10, horse_place_rate_last10, horse_avg_finish_last10, horse_starts_count,
       distance_win_rate AS horse_distance_win_rate, track_win_rate AS horse_track_win_rate,
       days_since_last_run::DOUBLE AS days_since_last_run,
       jockey.strike_rate AS jockey_strike_rate_90d, trainer.strike_rate AS trainer_strike_rate_90d,
       market_implied_prob
FROM {{priced_runners}} runner
JOIN {{horse_recent_form}} form USING (race_id, horse_id)
JOIN {{horse_context_win_rates}} context USING (race_id, horse_id)
LEFT JOIN rates jockey
       ON jockey.entity = 'jockey' AND jockey.entity_id = jockey_id AND jockey.race_date = runner.race_date
LEFT JOIN rates trainer
       ON trainer.entity = 'trainer' AND trainer.entity_id = trainer_id AND trainer.race_date = runner.race_date
