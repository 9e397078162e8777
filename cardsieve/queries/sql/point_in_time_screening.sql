WITH changes AS (
    FROM valid_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY credit_card_number, ipv4, changed_at)
)
SELECT t.txn_id, t.credit_card_number, t.ipv4, t.txn_time, c.change_id
FROM (FROM feed WHERE txn_time IS NOT NULL) t
ASOF LEFT JOIN changes c
    ON t.credit_card_number = c.credit_card_number AND t.ipv4 = c.ipv4
   AND t.txn_time >= c.changed_at
WHERE coalesce(c.change_type = 'add', t.listed)
