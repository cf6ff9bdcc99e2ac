WITH books AS (
    SELECT date_trunc('month', min(race_date))::DATE AS month_start, count(*)::INT AS n_runners,
           sum(1 / sp_odds) AS book
    FROM {{priced_runners}}
    GROUP BY race_id HAVING count(sp_odds) = count(*)
)
SELECT month_start, n_runners, count(*) AS n_races, avg(book) AS mean_overround, median(book) AS median_overround,
       min(book) AS min_overround, max(book) AS max_overround
FROM books GROUP BY month_start, n_runners
