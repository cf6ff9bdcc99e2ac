WITH RECURSIVE starts AS {{distinct_runners}}, strengths (step, horse_id, starts, wins, strength) AS (
    SELECT 0, horse_id, count(*), sum(win)::BIGINT, 1::DOUBLE FROM starts GROUP BY horse_id
    UNION ALL
    SELECT step + 1, horse_id, count(*), sum(win)::BIGINT, (1 + sum(win)) / (1 + sum(race_load))
    FROM (
        SELECT step, horse_id, win, sum(win) OVER race / sum(strength) OVER race AS race_load
        FROM strengths JOIN starts USING (horse_id)
        WHERE step < 20
        WINDOW race AS (PARTITION BY race_id)
    )
    GROUP BY step, horse_id
)
SELECT * EXCLUDE (step) FROM strengths WHERE step = 20
