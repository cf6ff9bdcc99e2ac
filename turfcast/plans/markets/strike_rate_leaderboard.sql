WITH people AS (
    SELECT entity, date_trunc('quarter', race_date)::DATE AS quarter_start, entity_id, count(*) AS runs,
           sum(win)::BIGINT AS wins, wins / runs AS strike_rate, coalesce(sum(market_implied_prob), 0) AS expected_wins
    FROM {{runs_by_person}}
    GROUP BY entity, quarter_start, entity_id HAVING runs >= 20
)
SELECT entity, quarter_start,
       row_number() OVER (PARTITION BY entity, quarter_start
                          ORDER BY strike_rate DESC, runs DESC, entity_id)::INT AS board_rank,
       entity_id, runs, wins, strike_rate, expected_wins
FROM people
QUALIFY board_rank <= 10
