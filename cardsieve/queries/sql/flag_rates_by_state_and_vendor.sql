WITH levels AS (
    SELECT unnest(['state_vendor', 'state', 'vendor', 'total']) AS level,
           unnest([state, state, NULL, NULL]) AS state,
           unnest([vendor, NULL, vendor, NULL]) AS vendor, listed
    FROM feed
    WHERE feed.vendor IS NOT NULL
)
SELECT level, state, vendor, count(*) AS txn_count, count(*) FILTER (listed) AS listed_count,
       listed_count / txn_count AS listed_rate
FROM levels
GROUP BY level, state, vendor
