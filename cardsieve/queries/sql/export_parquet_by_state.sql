SELECT credit_card_number, ipv4, nullif(state, '') AS state, vendor, masked_card_number
FROM flagged_rows
