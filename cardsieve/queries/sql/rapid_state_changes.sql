SELECT txn_id, credit_card_number, state,
       lag(txn_id) OVER timeline AS previous_txn_id, lag(state) OVER timeline AS previous_state,
       (epoch_us(txn_time) - epoch_us(lag(txn_time) OVER timeline)) / 1e6 AS gap_seconds
FROM latest_deliveries
WHERE credit_card_number <> '' AND txn_time IS NOT NULL AND regexp_full_match(state, '[A-Z]{2}')
WINDOW timeline AS (PARTITION BY credit_card_number ORDER BY txn_time, txn_id)
QUALIFY state <> previous_state AND gap_seconds <= 3600
