SELECT txn_id, credit_card_number, ipv4, state, vendor
FROM feed
WHERE vendor IS NOT NULL AND NOT listed
