SELECT credit_card_number, vendor, prefix AS matched_prefix, count(*) AS txn_count
FROM feed
WHERE credit_card_number IS NOT NULL
GROUP BY ALL
