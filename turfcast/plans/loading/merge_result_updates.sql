WITH merged AS (
    SELECT DISTINCT *, NULL::BIGINT AS update_id FROM runners ANTI JOIN result_updates USING (race_id, horse_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (published_at, voided) FROM {{newest_updates}} WHERE NOT voided
)
SELECT * REPLACE (if(isnan(weight_carried), NULL, weight_carried) AS weight_carried,
                  if(isnan(sp_odds), NULL, sp_odds) AS sp_odds)
FROM merged
