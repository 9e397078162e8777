SELECT state,
       row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, credit_card_number)::INTEGER
           AS place,
       credit_card_number, count(*) AS listed_count,
       count(*) / sum(count(*)) OVER (PARTITION BY state) AS state_share
FROM feed
WHERE listed
GROUP BY state, credit_card_number
QUALIFY place <= 10
