WITH alarms AS (
    SELECT is_fraud, unnest(['pair', 'card', 'address']) AS match_rule,
           unnest([
               listed,
               EXISTS (FROM watch_list w WHERE w.credit_card_number = p.credit_card_number),
               EXISTS (FROM watch_list w WHERE w.ipv4 = p.ipv4)
           ]) AS alarm
    FROM judged_payments p
)
SELECT match_rule,
       count(*) FILTER (alarm AND is_fraud) AS true_positives,
       count(*) FILTER (alarm AND NOT is_fraud) AS false_positives,
       count(*) FILTER (NOT alarm AND is_fraud) AS false_negatives,
       count(*) FILTER (NOT alarm AND NOT is_fraud) AS true_negatives,
       true_positives / nullif(count(*) FILTER (alarm), 0) AS "precision",
       true_positives / nullif(count(*) FILTER (is_fraud), 0) AS recall
FROM (VALUES ('pair'), ('card'), ('address')) AS rules(match_rule)
LEFT JOIN alarms USING (match_rule)
GROUP BY match_rule
