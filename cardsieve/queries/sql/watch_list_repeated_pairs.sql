WITH repeated AS (
    SELECT credit_card_number, ipv4, count(*) AS entries, count(DISTINCT status) AS statuses
    FROM watch_list
    WHERE credit_card_number IS NOT NULL AND ipv4 IS NOT NULL
    GROUP BY ALL
    HAVING entries > 1
)
SELECT credit_card_number, ipv4, entries, statuses, count(vendor) AS txn_count,
       count(vendor) * (entries - 1) AS surplus_flags
FROM repeated LEFT JOIN feed USING (credit_card_number, ipv4)
GROUP BY credit_card_number, ipv4, entries, statuses
