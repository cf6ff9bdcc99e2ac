-- Priced runners with the clipped market probability and its two errors, all null without a price.
SELECT *,
       CASE WHEN market_implied_prob IS NOT NULL
            THEN least(greatest(market_implied_prob, 0.01), 0.99) END AS clipped_prob,
       -ln(if(win = 1, clipped_prob, 1 - clipped_prob)) AS market_loss,
       (clipped_prob - win) ^ 2 AS market_error
FROM {{priced_runners}}
