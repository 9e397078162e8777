SELECT state, count(*) AS count FROM flagged_rows GROUP BY state
