SELECT file_id, line_no, reason, line FROM judged_delivery WHERE reason IS NOT NULL
