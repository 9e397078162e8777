SELECT credit_card_number, ipv4, count(txn_id) AS hit_count, count(DISTINCT txn_id) AS payments,
       count(DISTINCT state) AS states, min(txn_time) AS first_hit, max(txn_time) AS last_hit
FROM listed_pairs LEFT JOIN card_transactions USING (credit_card_number, ipv4)
GROUP BY ALL
