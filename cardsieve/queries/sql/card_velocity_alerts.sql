SELECT DISTINCT credit_card_number, txn_time, count(*) OVER (
           PARTITION BY credit_card_number ORDER BY epoch_us(txn_time)
           RANGE BETWEEN 600000000 PRECEDING AND CURRENT ROW
       ) AS recent_payments
FROM (SELECT DISTINCT txn_id, credit_card_number, txn_time FROM card_transactions)
WHERE credit_card_number <> '' AND txn_time IS NOT NULL
QUALIFY recent_payments >= 5
