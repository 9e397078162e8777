SELECT state, count(*) AS flagged,
       count(*) FILTER (coalesce(status, '') = '') AS no_status,
       count(*) FILTER (status <> '' AND status = state) AS agreeing,
       count(*) FILTER (status <> '' AND status IS DISTINCT FROM state) AS differing
FROM flagged_rows
GROUP BY state
