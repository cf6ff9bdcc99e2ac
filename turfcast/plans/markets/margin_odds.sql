SELECT DISTINCT model_name, race_id, horse_id,
       CASE WHEN prob BETWEEN 0 AND 1 THEN round_even(1 / greatest(prob, 0.001) * 100, 0) / 100 END AS fair_odds,
       CASE WHEN prob > 0 AND prob <= 1
            THEN greatest(round_even(1 / (prob * 1.15) * 100, 0) / 100, 1.1) END AS offered_odds
FROM forecasts
