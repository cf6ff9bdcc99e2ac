-- The update that counts for each runner in the change feed.
SELECT * FROM result_updates
QUALIFY row_number() OVER (PARTITION BY race_id, horse_id ORDER BY update_id DESC) = 1
