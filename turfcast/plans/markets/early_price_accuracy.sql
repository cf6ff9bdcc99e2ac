WITH leads AS (SELECT unnest([0, 10, 60, 360, 1440]) AS lead_minutes),
early AS (
    SELECT lead_minutes, race_id, horse_id, odds
    FROM (SELECT *, max(quoted_at) OVER (PARTITION BY race_id) AS closed_at FROM odds_quotes)
    JOIN leads ON quoted_at <= closed_at - to_minutes(lead_minutes)
    QUALIFY row_number() OVER (PARTITION BY lead_minutes, race_id, horse_id ORDER BY quoted_at DESC, quote_id DESC) = 1
),
chances AS (
    SELECT lead_minutes, race_id, win,
           if(isfinite(odds) AND odds > 0, 1 / odds, NULL) AS early,
           if(isfinite(sp_odds) AND sp_odds > 0, 1 / sp_odds, NULL) AS sp
    FROM (SELECT * FROM {{distinct_runners}}, leads) LEFT JOIN early USING (lead_minutes, race_id, horse_id)
),
counted AS (
    SELECT lead_minutes, race_id, win,
           least(greatest(early / sum(early) OVER race, 0.01), 0.99) AS early_prob,
           least(greatest(sp / sum(sp) OVER race, 0.01), 0.99) AS sp_prob
    FROM chances
    WINDOW race AS (PARTITION BY lead_minutes, race_id)
    QUALIFY count(early + sp) OVER race = count(*) OVER race
)
SELECT lead_minutes, count(DISTINCT race_id) AS n_races, count(race_id) AS n_runners,
       avg(-ln(if(win = 1, early_prob, 1 - early_prob))) AS early_log_loss,
       avg(-ln(if(win = 1, sp_prob, 1 - sp_prob))) AS sp_log_loss,
       avg((early_prob - win) ^ 2) AS early_brier,
       avg((sp_prob - win) ^ 2) AS sp_brier
FROM leads LEFT JOIN counted USING (lead_minutes)
GROUP BY lead_minutes
