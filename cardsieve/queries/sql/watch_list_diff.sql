WITH stored AS (
    SELECT credit_card_number, ipv4, count(*) AS entries,
           list_sort(list(DISTINCT coalesce('=' || status, 'none'))) AS statuses
    FROM watch_list
    WHERE credit_card_number IS NOT NULL AND ipv4 IS NOT NULL
    GROUP BY ALL
),
delivered AS (
    SELECT credit_card_number, ipv4, count(*) AS entries,
           list_sort(list(DISTINCT coalesce('=' || status, 'none'))) AS statuses
    FROM delivered_list
    GROUP BY ALL
)
SELECT credit_card_number, ipv4,
       CASE
           WHEN s.entries IS NULL THEN 'added'
           WHEN d.entries IS NULL THEN 'removed'
           ELSE 'status_changed'
       END AS difference,
       coalesce(s.entries, 0) AS old_entries, coalesce(d.entries, 0) AS new_entries
FROM stored s FULL JOIN delivered d USING (credit_card_number, ipv4)
WHERE s.statuses IS DISTINCT FROM d.statuses
