SELECT count(*) AS count FROM flagged_rows
