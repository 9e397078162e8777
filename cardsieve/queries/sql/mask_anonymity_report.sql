SELECT masked_card_number, count(DISTINCT credit_card_number) AS cards, count(*) AS txn_count,
       count(*) FILTER (crowd = 1) AS singled_out_rows
FROM (
    SELECT *, count(DISTINCT credit_card_number)
              OVER (PARTITION BY masked_card_number, ipv4, state) AS crowd
    FROM feed
    WHERE credit_card_number IS NOT NULL
)
GROUP BY ALL
