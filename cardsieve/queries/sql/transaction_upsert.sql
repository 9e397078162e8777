SELECT txn_id, credit_card_number, ipv4, state, txn_time, received_at, utc_time::DATE AS txn_date
FROM latest_deliveries
