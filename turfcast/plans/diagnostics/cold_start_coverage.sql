SELECT date_trunc('month', race_date)::DATE AS month_start, feature, count(*) AS n_rows,
       count(*) - count(value) AS n_defaulted,
       CASE feature WHEN 'days_since_last_run' THEN 90
                    WHEN 'horse_avg_finish_last10' THEN (SELECT avg(field_size) / 2 FROM {{distinct_runners}})
                    ELSE 0 END AS default_value
FROM {{unfilled_features}}
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    horse_win_rate_last10, horse_place_rate_last10, horse_avg_finish_last10, horse_distance_win_rate,
    horse_track_win_rate, days_since_last_run, jockey_strike_rate_90d, trainer_strike_rate_90d
))
GROUP BY month_start, feature
