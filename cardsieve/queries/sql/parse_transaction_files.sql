SELECT file_id, line_no, len(fields)::INTEGER AS field_count,
       credit_card_number, ipv4, state, malformed
FROM split_lines
