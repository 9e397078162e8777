-- Definitions that every statement can use.
WITH standard_prefixes AS (
    SELECT vendor, unnest(prefixes) AS prefix
    FROM (VALUES
        ('maestro', ['5018', '5020', '5038', '56##']),
        ('mastercard', ['51', '52', '54', '55', '222%']),
        ('visa', ['4']),
        ('amex', ['34', '37']),
        ('discover', ['6011', '65']),
        ('diners', ['300', '301', '304', '305', '36', '38']),
        ('jcb16', ['35']),
        ('jcb15', ['2131', '1800'])
    ) AS rules(vendor, prefixes)
),
-- Every delivery with its vendor, its mask and whether it is listed.
feed AS (
    SELECT t.*, p.vendor, p.prefix,
           regexp_replace(t.credit_card_number, '(?s).{0,9}$', '*********') AS masked_card_number,
           EXISTS (
               FROM watch_list w
               WHERE w.credit_card_number = t.credit_card_number AND w.ipv4 = t.ipv4
           ) AS listed,
           make_timestamp(epoch_us(t.txn_time)) AS utc_time
    FROM card_transactions t
    LEFT JOIN standard_prefixes p ON starts_with(t.credit_card_number, p.prefix)
),
flagged_rows AS (
    SELECT feed.*, w.status
    FROM feed JOIN watch_list w USING (credit_card_number, ipv4)
    WHERE vendor IS NOT NULL
),
latest_deliveries AS (
    FROM feed QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY received_at DESC) = 1
),
judged_payments AS (
    FROM latest_deliveries JOIN review_labels USING (txn_id) WHERE is_fraud IS NOT NULL
),
well_formed_addresses AS (
    SELECT DISTINCT ipv4
    FROM card_transactions
    WHERE regexp_full_match(ipv4, '(0|[1-9][0-9]{0,2})(\.(0|[1-9][0-9]{0,2})){3}')
      AND list_max(TRY_CAST(string_split(ipv4, '.') AS INTEGER[])) <= 255
),
split_lines AS (
    SELECT l.*, len(fields) < 3 AS malformed,
           fields[1] AS credit_card_number, fields[2] AS ipv4, fields[3] AS state, p.vendor,
           regexp_replace(fields[1], '(?s).{0,9}$', '*********') AS masked_card_number
    FROM (SELECT *, string_split(line, ',') AS fields FROM transaction_lines) l
    LEFT JOIN standard_prefixes p ON starts_with(fields[1], p.prefix)
),
sanitized_lines AS (
    FROM split_lines WHERE NOT malformed AND vendor IS NOT NULL
),
judged_delivery AS (
    SELECT *, string_split(stripped, ',') AS fields,
           CASE
               WHEN line_no = 1 THEN 'header'
               WHEN stripped = '' THEN 'blank'
               WHEN bool_or(stripped = '' AND line_no > 1)
                    OVER (PARTITION BY file_id ORDER BY line_no) THEN 'after_blank'
               WHEN len(fields) NOT IN (2, 3) THEN 'field_count'
               WHEN length(fields[1]) > 25 OR length(fields[2]) > 20 OR length(fields[3]) > 2
                   THEN 'too_long'
           END AS reason
    FROM (
        SELECT *, regexp_replace(line, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped
        FROM watch_list_lines
    )
),
delivered_list AS (
    SELECT fields[1] AS credit_card_number, fields[2] AS ipv4, fields[3] AS status
    FROM judged_delivery
    WHERE reason IS NULL
),
listed_pairs AS (
    SELECT credit_card_number, ipv4, max(status) AS status
    FROM watch_list
    WHERE credit_card_number IS NOT NULL AND ipv4 IS NOT NULL
    GROUP BY ALL
),
valid_changes AS (
    SELECT DISTINCT *
    FROM watch_list_changes
    WHERE change_type IN ('add', 'remove') AND credit_card_number IS NOT NULL AND ipv4 IS NOT NULL
),
deciding_changes AS (
    FROM valid_changes
    QUALIFY row_number() OVER (
        PARTITION BY credit_card_number, ipv4 ORDER BY changed_at DESC, change_id DESC
    ) = 1
),
-- Each distinct rule and prefix, with the place at which the prefix's length is probed.
rule_entries AS (
    SELECT DISTINCT rule_no, vendor, prefix, dense_rank() OVER (ORDER BY first_use) AS probe_order
    FROM (
        SELECT *, min([rule_no, place]) OVER (PARTITION BY length(prefix)) AS first_use
        FROM (
            SELECT rule_no, vendor, unnest(prefixes) AS prefix,
                   generate_subscripts(prefixes, 1) AS place
            FROM prefix_rules
        )
        WHERE prefix IS NOT NULL
    )
),
rule_matches AS (
    SELECT *, row_number() OVER (
               PARTITION BY credit_card_number ORDER BY probe_order, rule_no DESC
           ) = 1 AS wins
    FROM (SELECT DISTINCT credit_card_number FROM card_transactions)
    JOIN rule_entries ON starts_with(credit_card_number, prefix)
)
