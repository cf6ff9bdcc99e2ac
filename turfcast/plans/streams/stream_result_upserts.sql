SELECT * FROM {{merge_result_updates}} WHERE update_id IS NOT NULL
