WITH digits AS (
    SELECT credit_card_number, unnest(string_split(reverse(credit_card_number), '')) AS digit,
           unnest(range(length(credit_card_number))) AS place
    FROM (SELECT DISTINCT credit_card_number FROM card_transactions)
    WHERE regexp_full_match(credit_card_number, '[0-9]{12,19}')
),
luhn AS (
    SELECT credit_card_number, sum(weighted // 10 + weighted % 10) % 10 = 0 AS passes
    FROM (SELECT *, digit::INTEGER * (1 + place % 2) AS weighted FROM digits)
    GROUP BY ALL
)
SELECT vendor,
       CASE WHEN passes THEN 'valid' WHEN NOT passes THEN 'bad_checksum' ELSE 'malformed' END
           AS verdict,
       count(DISTINCT credit_card_number) AS cards, count(*) AS txn_count
FROM feed LEFT JOIN luhn USING (credit_card_number)
WHERE credit_card_number IS NOT NULL
GROUP BY ALL
