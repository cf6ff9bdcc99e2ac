WITH levels AS (
    SELECT model_name, sum(win) AS winners, sum(1 - win) AS losers,
           sum(losers) OVER (PARTITION BY model_name ORDER BY prob) - losers / 2 AS losers_beaten
    FROM {{settled_forecasts}}
    GROUP BY model_name, prob
)
SELECT model_name, sum(winners)::BIGINT AS n_winners, sum(losers)::BIGINT AS n_losers,
       sum(winners * losers_beaten) / nullif(n_winners * n_losers, 0) AS auc
FROM levels GROUP BY model_name
