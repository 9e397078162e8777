SELECT unnest(['csv', 'parquet', 'json']) AS format, rows_read,
       unnest([0, empty_states, 0]) AS missing_rows, unnest([0, empty_states, 0]) AS extra_rows
FROM (SELECT count(*) AS rows_read, count(*) FILTER (state = '') AS empty_states FROM flagged_rows)
