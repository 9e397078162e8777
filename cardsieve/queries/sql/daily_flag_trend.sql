WITH days AS (
    SELECT vendor, utc_time::DATE AS txn_date, count(*) AS txn_count,
           count(*) FILTER (listed) AS listed_count
    FROM feed
    WHERE vendor IS NOT NULL AND txn_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, listed_count / txn_count AS listed_rate, (
           SELECT sum(p.listed_count) / sum(p.txn_count)
           FROM days p
           WHERE p.vendor = d.vendor AND d.txn_date - p.txn_date BETWEEN 1 AND 7
       ) AS prior_week_rate
FROM days d
