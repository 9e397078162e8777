WITH judged AS (
    SELECT *, CASE
               WHEN received_at >= max(received_at) OVER () - INTERVAL 720 HOUR THEN 'current'
               WHEN listed THEN 'held'
               ELSE 'erased'
           END AS outcome
    FROM feed
)
SELECT txn_id,
       if(outcome = 'erased', masked_card_number, credit_card_number) AS credit_card_number,
       if(outcome = 'erased', NULL, ipv4) AS ipv4, state, txn_time, received_at, outcome
FROM judged
