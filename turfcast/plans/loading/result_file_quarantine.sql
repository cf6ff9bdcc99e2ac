SELECT line_id, file_name, line_no, reason, column_name, kept_line_id, line_text
FROM {{checked_result_lines}}
WHERE reason IS NOT NULL
