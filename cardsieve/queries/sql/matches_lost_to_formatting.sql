WITH cleaned AS (
    SELECT *, translate(credit_card_number, ' -' || chr(160), '') AS clean_card,
           regexp_replace(
               replace(ipv4, ' ', ''),
               '^0*([0-9]+)\.0*([0-9]+)\.0*([0-9]+)\.0*([0-9]+)(:[0-9]+)?$', '\1.\2.\3.\4'
           ) AS clean_ipv4
    FROM (
        SELECT txn_id, credit_card_number, ipv4 FROM feed WHERE NOT listed
        UNION ALL
        SELECT NULL, credit_card_number, ipv4 FROM watch_list
    )
)
SELECT txn_id, credit_card_number, ipv4, clean_card, clean_ipv4
FROM cleaned SEMI JOIN (FROM cleaned WHERE txn_id IS NULL) USING (clean_card, clean_ipv4)
WHERE txn_id IS NOT NULL AND clean_card <> '' AND clean_ipv4 <> ''
