WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, race_id ORDER BY prob DESC, horse_id) AS pick
    FROM {{settled_forecasts}}
), books AS (
    SELECT model_name, sum(prob) AS total, sum(prob * win) AS winner_prob, sum(pick * win) AS winner_rank
    FROM ranked JOIN (SELECT race_id, count(*) AS n_runners FROM {{distinct_runners}} GROUP BY race_id) USING (race_id)
    GROUP BY model_name, race_id, n_runners
    HAVING count(*) = n_runners AND total > 0 AND sum(win) = 1
)
SELECT model_name, count(*) AS n_races, avg(total) AS mean_prob_total,
       avg(-ln(greatest(winner_prob / total, pow(2, -52)))) AS race_log_loss,
       avg((winner_rank = 1)::INT) AS top_pick_rate, avg((winner_rank <= 3)::INT) AS top_three_rate,
       avg(winner_rank) AS mean_winner_rank
FROM books GROUP BY model_name
