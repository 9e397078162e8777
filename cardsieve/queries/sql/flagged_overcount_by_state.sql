SELECT state, count(*) FILTER (kind = 'flag') AS flagged,
       count(*) FILTER (kind = 'flag') - count(*) FILTER (kind = 'delivery') AS list_repeats,
       count(*) FILTER (kind = 'delivery') - count(*) FILTER (kind = 'payment') AS redeliveries,
       count(*) FILTER (kind = 'payment') AS payments
FROM (
    SELECT state, 'flag' AS kind FROM flagged_rows
    UNION ALL
    SELECT state, 'delivery' FROM feed WHERE listed AND vendor IS NOT NULL
    UNION ALL
    SELECT state, 'payment' FROM latest_deliveries WHERE listed AND vendor IS NOT NULL
)
GROUP BY state
