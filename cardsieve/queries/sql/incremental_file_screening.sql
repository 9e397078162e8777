WITH files AS (
    SELECT file_id, landed_at, count(*) AS line_count,
           string_agg(line, chr(10) ORDER BY line_no) AS content
    FROM transaction_lines
    GROUP BY ALL
),
ledger AS (
    SELECT *, nullif(
               first(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id), file_id
           ) AS copy_of
    FROM files
),
hits AS (
    SELECT file_id, count(*) AS flagged
    FROM sanitized_lines JOIN watch_list USING (credit_card_number, ipv4)
    GROUP BY ALL
)
SELECT file_id, copy_of, line_count,
       CASE WHEN copy_of IS NULL THEN coalesce(flagged, 0) ELSE 0 END AS flagged
FROM ledger LEFT JOIN hits USING (file_id)
