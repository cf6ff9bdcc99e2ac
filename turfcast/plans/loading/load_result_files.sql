SELECT cell[1]::BIGINT AS race_id, cell[2][1:10]::DATE AS race_date, cell[3] AS track, cell[4]::INT AS distance_f,
       cell[5] AS going, cell[6]::INT AS race_class, cell[7]::INT AS field_size, cell[8]::BIGINT AS horse_id,
       cell[9]::BIGINT AS jockey_id, cell[10]::BIGINT AS trainer_id, cell[11]::INT AS age,
       cell[12]::DOUBLE AS weight_carried, cell[13]::INT AS barrier, cell[14]::INT AS finish_position,
       cell[15]::INT AS win, cell[16]::INT AS place, cell[17]::DOUBLE AS sp_odds
FROM {{checked_result_lines}}
WHERE reason IS NULL
