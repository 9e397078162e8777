SELECT txn_id, credit_card_number, ipv4, state,
       CASE WHEN listed THEN 'no_longer_listed' ELSE 'newly_listed' END AS outcome
FROM feed t
WHERE listed <> EXISTS (
    FROM delivered_list d WHERE d.credit_card_number = t.credit_card_number AND d.ipv4 = t.ipv4
)
