-- One row per runner.
SELECT DISTINCT * FROM runners
