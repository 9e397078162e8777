SELECT left(credit_card_number, 4) AS card_start, count(*) AS txn_count,
       count(DISTINCT credit_card_number) AS cards, count(*) FILTER (listed) AS listed_count
FROM feed
WHERE credit_card_number IS NOT NULL AND vendor IS NULL
GROUP BY ALL
