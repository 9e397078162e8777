SELECT credit_card_number, ipv4, state, vendor, masked_card_number FROM flagged_rows
