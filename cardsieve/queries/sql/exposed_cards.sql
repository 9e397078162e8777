WITH uses AS (
    FROM card_transactions WHERE credit_card_number <> '' AND ipv4 <> ''
),
suspects AS (
    SELECT ipv4
    FROM uses SEMI JOIN watch_list USING (ipv4)
    GROUP BY ipv4
    HAVING count(DISTINCT credit_card_number) <= 50
)
SELECT credit_card_number, count(DISTINCT ipv4) AS suspect_addresses, count(*) AS txn_count,
       min(txn_time) AS first_use, max(txn_time) AS last_use
FROM uses JOIN suspects USING (ipv4) ANTI JOIN watch_list USING (credit_card_number)
GROUP BY ALL
