WITH closes AS (
    SELECT DISTINCT make_timestamp(epoch_us(received_at))::DATE AS close_date FROM card_transactions
),
taken AS (
    FROM closes JOIN feed ON make_timestamp(epoch_us(received_at))::DATE <= close_date
    QUALIFY row_number() OVER (PARTITION BY close_date, txn_id ORDER BY received_at DESC) = 1
),
counts AS (
    SELECT close_date, {'txn_date': utc_time::DATE, 'state': state, 'vendor': vendor} AS cell,
           count(*) AS payments
    FROM taken
    WHERE listed AND vendor IS NOT NULL
    GROUP BY ALL
)
SELECT close_date, cell.txn_date, cell.state, cell.vendor, coalesce(payments, 0) AS listed_payments,
       listed_payments - coalesce(lag(payments) OVER (PARTITION BY cell ORDER BY close_date), 0)
           AS adjustment
FROM closes
CROSS JOIN (SELECT DISTINCT cell FROM counts)
LEFT JOIN counts USING (close_date, cell)
QUALIFY adjustment <> 0
