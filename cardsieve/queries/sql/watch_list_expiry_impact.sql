WITH limits AS (
    SELECT unnest([1, 3, 7, 14, 28]) AS idle_days
),
watched AS (
    SELECT min(utc_time)::DATE AS first_day, max(utc_time)::DATE AS last_day FROM feed
),
pairs AS (
    SELECT [credit_card_number, ipv4] AS pair FROM listed_pairs
),
hits AS (
    SELECT [credit_card_number, ipv4] AS pair, utc_time::DATE AS day
    FROM feed
    WHERE listed AND txn_time IS NOT NULL
),
-- The idle clock starts after each day with a hit, and on the first day.
clock_starts AS (
    SELECT pair, day + 1 AS since FROM hits UNION SELECT pair, first_day FROM pairs, watched
),
strikes AS (
    SELECT idle_days, pair, min(since + idle_days) AS struck_from
    FROM limits, clock_starts, watched
    WHERE since + idle_days <= last_day + 1 AND NOT EXISTS (
        FROM hits WHERE hits.pair = clock_starts.pair AND day - since BETWEEN 0 AND idle_days - 1
    )
    GROUP BY ALL
)
SELECT idle_days, (SELECT count(*) FROM pairs) AS pairs,
       count(DISTINCT strikes.pair) AS struck_pairs, count(DISTINCT hits.pair) AS returning_pairs,
       (SELECT count(*) FROM hits) AS hits, count(day) AS missed_hits
FROM limits
LEFT JOIN strikes USING (idle_days)
LEFT JOIN hits ON hits.pair = strikes.pair AND day >= struck_from
GROUP BY idle_days
