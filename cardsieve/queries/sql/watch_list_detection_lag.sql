WITH reports AS (
    SELECT credit_card_number, ipv4, changed_at AS reported_at, received_at AS arrived_at
    FROM valid_changes ANTI JOIN watch_list USING (credit_card_number, ipv4)
    WHERE change_type = 'add'
    QUALIFY row_number() OVER (
        PARTITION BY credit_card_number, ipv4 ORDER BY changed_at, received_at
    ) = 1
),
payments AS (
    FROM card_transactions
    QUALIFY row_number() OVER (
        PARTITION BY txn_id, credit_card_number, ipv4 ORDER BY received_at DESC
    ) = 1
)
SELECT credit_card_number, ipv4, reported_at, arrived_at,
       count(*) FILTER (txn_time < reported_at) AS before_report,
       count(*) FILTER (txn_time >= reported_at AND txn_time < arrived_at) AS in_transit,
       max(epoch_us(reported_at) - epoch_us(txn_time)) FILTER (txn_time < reported_at) / 1e6
           AS lag_seconds
FROM reports LEFT JOIN payments USING (credit_card_number, ipv4)
GROUP BY ALL
