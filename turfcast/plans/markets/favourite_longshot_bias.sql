SELECT list_max([band FOR band IN [0, 2, 4, 8, 16, 32, 64] IF band <= sp_odds]) AS band_from,
       count(*) AS n, sum(win)::BIGINT AS wins, sum(market_implied_prob) AS expected_wins,
       wins / expected_wins AS actual_to_expected, avg(win * sp_odds) AS mean_return
FROM {{priced_runners}}
WHERE sp_odds IS NOT NULL
GROUP BY band_from
