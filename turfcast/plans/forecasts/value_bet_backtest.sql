WITH ledger AS (
    SELECT model_name, race_date, count(*) AS n_bets, sum(win)::BIGINT AS n_won,
           sum(if(win = 1, round(sp_odds * 100)::BIGINT, 0) - 100)::BIGINT AS profit_cents,
           sum(profit_cents) OVER (PARTITION BY model_name ORDER BY race_date)::BIGINT AS total_cents
    FROM {{settled_forecasts}}
    WHERE prob * sp_odds > 1
    GROUP BY model_name, race_date
)
SELECT *, greatest(0, max(total_cents) OVER so_far) - total_cents AS drawdown_cents
FROM ledger
WINDOW so_far AS (PARTITION BY model_name ORDER BY race_date)
