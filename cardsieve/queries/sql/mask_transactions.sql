SELECT txn_id, masked_card_number, ipv4, state, txn_time FROM feed
