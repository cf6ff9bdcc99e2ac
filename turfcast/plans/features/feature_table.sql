SELECT * REPLACE (
    coalesce(horse_win_rate_last10, 0) AS horse_win_rate_last10,
    coalesce(horse_place_rate_last10, 0) AS horse_place_rate_last10,
    coalesce(horse_avg_finish_last10, avg(field_size) OVER () / 2) AS horse_avg_finish_last10,
    coalesce(horse_distance_win_rate, 0) AS horse_distance_win_rate,
    coalesce(horse_track_win_rate, 0) AS horse_track_win_rate,
    coalesce(days_since_last_run, 90) AS days_since_last_run,
    coalesce(jockey_strike_rate_90d, 0) AS jockey_strike_rate_90d,
    coalesce(trainer_strike_rate_90d, 0) AS trainer_strike_rate_90d
)
FROM {{unfilled_features}}
