WITH tallies AS (
    SELECT count(*) AS all_rows,
           count(*) FILTER (coalesce(credit_card_number, '') = '') AS card_missing,
           count(*) FILTER (coalesce(t.ipv4, '') = '') AS ipv4_missing,
           count(*) FILTER (coalesce(state, '') = '') AS state_missing,
           count(*) FILTER (NOT regexp_full_match(credit_card_number, '|[0-9]{12,19}'))
               AS card_malformed,
           count(*) FILTER (t.ipv4 <> '' AND a.ipv4 IS NULL) AS ipv4_malformed,
           count(*) FILTER (NOT regexp_full_match(state, '|[A-Z]{2}')) AS state_malformed,
           count(*) FILTER (txn_time IS NULL) AS time_missing,
           count(*) FILTER (txn_time > received_at) AS time_ahead,
           count(*) FILTER (received_at > txn_time + INTERVAL 24 HOUR) AS late
    FROM card_transactions t LEFT JOIN well_formed_addresses a USING (ipv4)
)
SELECT check_name, failed_rows, failed_rows / nullif(all_rows, 0) AS failed_share
FROM (UNPIVOT tallies ON COLUMNS(* EXCLUDE (all_rows)) INTO NAME check_name VALUE failed_rows)
