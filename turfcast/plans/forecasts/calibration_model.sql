-- An interpolated edge is below one of the values exactly when the value at its whole position is.
WITH kept AS {{prediction_table}}, deciles AS (
    SELECT model_name, [sorted[1 + k * (len(sorted) - 1) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT model_name, list(predicted_prob ORDER BY predicted_prob) AS sorted FROM kept GROUP BY model_name)
)
SELECT model_name, len([edge FOR edge IN edges IF edge < predicted_prob])::INT AS bin,
       count(*) AS n, avg(predicted_prob) AS prob_pred, avg(win) AS prob_true
FROM kept JOIN deciles USING (model_name)
GROUP BY model_name, bin
