-- An interpolated edge is below one of the values exactly when the value at its whole position is.
WITH kept AS (
    SELECT round(market_implied_prob, 9) AS prob, win
    FROM {{fold_dates}} JOIN {{priced_runners}} ON race_date >= val_start AND race_date < val_end
    WHERE market_implied_prob IS NOT NULL
), deciles AS (
    SELECT [sorted[1 + k * (len(sorted) - 1) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT list(prob ORDER BY prob) AS sorted FROM kept)
)
SELECT len([edge FOR edge IN edges IF edge < prob])::INT AS bin,
       count(*) AS n, avg(prob) AS prob_pred, avg(win) AS prob_true
FROM (SELECT *, (SELECT edges FROM deciles) AS edges FROM kept)
GROUP BY bin
