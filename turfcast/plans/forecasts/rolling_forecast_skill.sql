SELECT model_name, race_date, count(*) OVER recent AS n, avg(model_error) OVER recent AS model_brier,
       avg(market_error) OVER recent AS market_brier, model_brier / market_brier AS brier_ratio
FROM {{settled_forecasts}}
WHERE market_implied_prob IS NOT NULL
WINDOW recent AS (PARTITION BY model_name ORDER BY race_date RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
QUALIFY row_number() OVER (PARTITION BY model_name, race_date) = 1
