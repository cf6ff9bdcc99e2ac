SELECT * EXCLUDE (overround, market_implied_prob)
         REPLACE (if(isnan(weight_carried), NULL, weight_carried) AS weight_carried)
FROM {{priced_runners}}
