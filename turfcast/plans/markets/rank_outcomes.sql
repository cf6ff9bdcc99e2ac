SELECT race_id, horse_id,
       CASE WHEN score IS NOT NULL
            THEN row_number() OVER (PARTITION BY race_id ORDER BY score DESC NULLS LAST, horse_id)
       END::INT AS finish_position,
       coalesce(finish_position = 1, false)::INT AS win,
       coalesce(finish_position <= 3, false)::INT AS place
FROM {{finite_scores}}
