SELECT txn_id, credit_card_number, prefix AS matched_prefix, nullif(vendor, '') AS vendor
FROM card_transactions
LEFT JOIN (FROM rule_matches WHERE wins) USING (credit_card_number)
