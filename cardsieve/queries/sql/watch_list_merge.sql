SELECT credit_card_number, ipv4, status, change_id AS last_change_id
FROM deciding_changes
WHERE change_type = 'add'
UNION ALL
SELECT credit_card_number, ipv4, status, NULL
FROM listed_pairs ANTI JOIN deciding_changes USING (credit_card_number, ipv4)
