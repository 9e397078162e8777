SELECT txn_id, masked_card_number, ipv4, state, vendor, listed, status
FROM feed LEFT JOIN listed_pairs USING (credit_card_number, ipv4)
WHERE vendor IS NOT NULL
