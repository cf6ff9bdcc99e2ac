-- The exponent is found by halving an interval of its logarithm.
WITH RECURSIVE books AS (
    SELECT race_id, list(1 / sp_odds) AS chances FROM {{priced_runners}} WHERE sp_odds > 1
    GROUP BY race_id HAVING count(*) >= 2
), search (race_id, chances, step, log_k) AS (
    SELECT race_id, chances, 0, 0::DOUBLE FROM books
    UNION ALL
    SELECT race_id, chances, step + 1,
           log_k + sign(list_sum([pow(chance, exp(log_k)) FOR chance IN chances]) - 1) * 20 / pow(2, step)
    FROM search WHERE step < 56
)
SELECT race_id, horse_id, exp(log_k) AS exponent, pow(1 / sp_odds, exponent) AS power_prob,
       1 / sp_odds / list_sum(chances) AS proportional_prob
FROM {{priced_runners}} JOIN search USING (race_id)
WHERE step = 56 AND sp_odds > 1
