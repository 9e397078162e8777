WITH events AS (
    SELECT credit_card_number, ipv4, changed_at, arg_max(change_type, change_id) AS change_type
    FROM valid_changes
    GROUP BY ALL
    UNION ALL
    SELECT credit_card_number, ipv4, NULL, 'add' FROM listed_pairs
),
-- The additions that the same removal ends make one period.
with_ends AS (
    SELECT *, min(changed_at) FILTER (change_type = 'remove') OVER (
               PARTITION BY credit_card_number, ipv4 ORDER BY changed_at DESC NULLS LAST
           ) AS listed_to
    FROM events
)
SELECT credit_card_number, ipv4, first(changed_at ORDER BY changed_at NULLS FIRST) AS listed_from,
       listed_to
FROM with_ends
WHERE change_type = 'add'
GROUP BY ALL
