SELECT vendor, count(*) AS count FROM flagged_rows GROUP BY vendor
