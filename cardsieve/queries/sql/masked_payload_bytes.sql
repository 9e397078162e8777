SELECT masked_card_number, ipv4, state,
       strlen(concat(masked_card_number, ipv4, state)) AS num_bytes
FROM flagged_rows
