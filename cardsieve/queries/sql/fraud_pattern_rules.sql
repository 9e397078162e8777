WITH traits AS (
    SELECT left(credit_card_number, 6) AS card_start, state,
           (hour(utc_time) // 6)::INTEGER AS day_quarter, txn_id, is_fraud
    FROM judged_payments
),
-- The three bits of `fixed` say which traits a pattern fixes.
matched AS (
    SELECT DISTINCT txn_id, is_fraud,
           CASE WHEN fixed & 1 > 0 THEN card_start END AS card_start,
           CASE WHEN fixed & 2 > 0 THEN state END AS state,
           CASE WHEN fixed & 4 > 0 THEN day_quarter END AS day_quarter
    FROM (SELECT *, unnest(range(1, 8)) AS fixed FROM traits)
),
patterns AS (
    SELECT card_start, state, day_quarter, count(*) AS payments,
           count(*) FILTER (is_fraud) AS frauds
    FROM matched
    WHERE card_start IS NOT NULL OR state IS NOT NULL OR day_quarter IS NOT NULL
    GROUP BY ALL
)
FROM (
    SELECT *, (frauds * (SELECT count(*) FROM traits))
              / (payments * (SELECT count(*) FROM traits WHERE is_fraud)) AS lift
    FROM patterns
)
WHERE frauds >= 5 AND lift >= 2
