SELECT model_name, dimension, coalesce(label, '(none)') AS segment, count(*) AS n, sum(win)::BIGINT AS wins,
       avg(model_loss) AS model_log_loss, avg(market_loss) AS market_log_loss,
       avg(model_error) AS model_brier, avg(market_error) AS market_brier
FROM (
    SELECT model_name, win, model_loss, market_loss, model_error, market_error, 'all' AS "all",
           COLUMNS(['track', 'distance_f', 'race_class', 'field_size', 'trainer_id'])::VARCHAR
    FROM {{settled_forecasts}}
    WHERE market_implied_prob IS NOT NULL
) UNPIVOT INCLUDE NULLS (label FOR dimension IN (track, distance_f, race_class, field_size, trainer_id, "all"))
GROUP BY model_name, dimension, segment
