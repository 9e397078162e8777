SELECT rule_no, prefix, vendor, count(*) AS matched_rows, count(*) FILTER (wins) AS won_rows
FROM card_transactions JOIN rule_matches USING (credit_card_number)
GROUP BY ALL
HAVING won_rows < matched_rows
