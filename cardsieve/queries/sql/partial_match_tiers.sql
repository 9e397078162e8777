SELECT state,
       CASE
           WHEN listed THEN 'pair'
           WHEN card_listed AND address_listed THEN 'both_apart'
           WHEN card_listed THEN 'card_only'
           WHEN address_listed THEN 'address_only'
           ELSE 'none'
       END AS tier,
       count(*) AS txn_count, count(DISTINCT credit_card_number) AS cards
FROM (
    SELECT *, credit_card_number IN (SELECT credit_card_number FROM watch_list) AS card_listed,
           ipv4 IN (SELECT ipv4 FROM watch_list) AS address_listed
    FROM feed
)
GROUP BY ALL
