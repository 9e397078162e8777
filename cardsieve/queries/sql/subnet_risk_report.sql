SELECT regexp_replace(ipv4, '[0-9]+$', '0/24') AS subnet, count(*) AS txn_count,
       count(DISTINCT ipv4) AS addresses, count(DISTINCT credit_card_number) AS cards,
       count(*) FILTER (listed) AS listed_count,
       count(DISTINCT ipv4) FILTER (listed) AS listed_addresses,
       listed_count / txn_count AS listed_rate
FROM feed JOIN well_formed_addresses USING (ipv4)
GROUP BY subnet
