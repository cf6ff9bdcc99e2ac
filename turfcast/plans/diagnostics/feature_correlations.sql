WITH cells AS {{feature_values}}
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS n,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
FROM cells a JOIN cells b ON a.race_id = b.race_id AND a.horse_id = b.horse_id AND a.feature < b.feature
GROUP BY feature_a, feature_b
