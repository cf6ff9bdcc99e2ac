-- Every record line of the result files with its typed values and, if it is rejected, why.
WITH records AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),){17}')
                THEN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) END AS raw
    FROM result_lines
    WHERE line_text <> '' AND NOT starts_with(line_text, 'race_id,')
), layout (position, name, kind, required) AS (
    VALUES (1, 'race_id', 'id', true), (2, 'race_date', 'date', true), (3, 'track', 'text', false),
           (4, 'distance_f', 'int', false), (5, 'going', 'text', false), (6, 'race_class', 'int', false),
           (7, 'field_size', 'int', true), (8, 'horse_id', 'id', true), (9, 'jockey_id', 'id', false),
           (10, 'trainer_id', 'id', false), (11, 'age', 'int', false), (12, 'weight_carried', 'double', false),
           (13, 'barrier', 'int', false), (14, 'finish_position', 'int', false), (15, 'win', 'flag', true),
           (16, 'place', 'flag', true), (17, 'sp_odds', 'double', false)
), cells AS (
    SELECT line_id, layout.*,
           nullif(nullif(CASE WHEN starts_with(raw[position], '"') THEN replace(raw[position][2:-2], '""', '"')
                              ELSE raw[position] END, ''), 'NaN') AS cell
    FROM records JOIN layout ON position <= len(raw)
), judged AS (
    SELECT *,
           cell IS NOT NULL AND NOT coalesce(CASE kind
               WHEN 'text' THEN true
               WHEN 'date' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                                AND year(try_cast(cell[1:10] AS DATE)) > 0
               WHEN 'double' THEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                  AND isfinite(try_cast(cell AS DOUBLE))
               WHEN 'id' THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS BIGINT) IS NOT NULL
               WHEN 'int' THEN regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INTEGER) IS NOT NULL
               ELSE regexp_full_match(cell, '[+-]?\d+') AND try_cast(cell AS INTEGER) IN (0, 1)
           END, false) AS malformed
    FROM cells
), per_line AS (
    SELECT line_id, list(cell ORDER BY position) AS cell,
           arg_min(name, position) FILTER (malformed) AS malformed_column,
           arg_min(name, position) FILTER (required AND cell IS NULL) AS missing_column
    FROM judged GROUP BY line_id
), faults AS (
    SELECT *,
           CASE WHEN raw IS NULL THEN 'field_count'
                WHEN malformed_column IS NOT NULL THEN 'bad_value'
                WHEN missing_column IS NOT NULL THEN 'missing_value'
                WHEN try_cast(cell[17] AS DOUBLE) <= 0 THEN 'bad_odds' END AS fault
    FROM records LEFT JOIN per_line USING (line_id)
), firsts AS (
    SELECT *, min(line_id) FILTER (fault IS NULL)
                  OVER (PARTITION BY try_cast(cell[1] AS BIGINT), try_cast(cell[8] AS BIGINT)) AS first_line_id
    FROM faults
)
SELECT line_id, file_name, line_no, line_text, cell,
       coalesce(fault, CASE WHEN line_id > first_line_id THEN 'duplicate' END) AS reason,
       coalesce(malformed_column, missing_column, CASE WHEN fault = 'bad_odds' THEN 'sp_odds' END) AS column_name,
       CASE WHEN fault IS NULL AND line_id > first_line_id THEN first_line_id END AS kept_line_id
FROM firsts
