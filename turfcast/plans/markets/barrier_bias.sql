SELECT lower(trim(track, ' ')) AS track_key, distance_f, barrier, count(*) AS n, sum(win)::BIGINT AS wins,
       sum(market_implied_prob) AS expected_wins, wins / expected_wins AS actual_to_expected
FROM {{priced_runners}}
WHERE sp_odds IS NOT NULL AND track IS NOT NULL AND distance_f IS NOT NULL AND barrier IS NOT NULL
GROUP BY track_key, distance_f, barrier
