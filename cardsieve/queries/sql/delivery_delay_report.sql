SELECT utc_time::DATE AS txn_date, count(*) AS deliveries,
       count(*) FILTER (seconds <= 60) AS within_minute,
       count(*) FILTER (seconds <= 3600) AS within_hour,
       count(*) FILTER (seconds <= 86400) AS within_day,
       count(*) FILTER (seconds <= 3 * 86400) AS within_three_days,
       greatest(max(seconds), 0) AS max_seconds
FROM (SELECT utc_time, (epoch_us(received_at) - epoch_us(txn_time)) / 1e6 AS seconds FROM feed)
WHERE utc_time IS NOT NULL
GROUP BY ALL
