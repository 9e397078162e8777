SELECT vendor AS literal_vendor,
       CASE
           WHEN regexp_matches(credit_card_number, '^56[0-9][0-9]') THEN 'maestro'
           WHEN starts_with(credit_card_number, '222') THEN 'mastercard'
           WHEN prefix <> '56##' THEN vendor
       END AS pattern_vendor,
       count(*) AS txn_count, count(*) FILTER (listed) AS listed_count
FROM feed
GROUP BY ALL
