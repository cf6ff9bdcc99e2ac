SELECT * REPLACE (nullif(track, '') AS track, nullif(going, '') AS going,
                  if(isnan(weight_carried), NULL, weight_carried) AS weight_carried,
                  if(isnan(sp_odds), NULL, sp_odds) AS sp_odds)
FROM runners
