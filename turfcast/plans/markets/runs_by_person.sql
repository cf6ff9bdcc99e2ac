-- Each priced runner once for its jockey and once for its trainer, where they are known.
WITH runs AS {{priced_runners}}
SELECT 'jockey' AS entity, jockey_id AS entity_id, * FROM runs WHERE jockey_id IS NOT NULL
UNION ALL
SELECT 'trainer', trainer_id, * FROM runs WHERE trainer_id IS NOT NULL
