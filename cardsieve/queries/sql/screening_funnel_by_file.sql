SELECT file_id, count(*) AS line_count,
       count(*) FILTER (l.malformed) AS malformed,
       count(*) FILTER (NOT l.malformed AND vendor IS NULL) AS unclassified,
       count(*) FILTER (NOT l.malformed AND vendor IS NOT NULL AND w.ipv4 IS NOT NULL) AS listed,
       count(*) FILTER (NOT l.malformed AND vendor IS NOT NULL AND w.ipv4 IS NULL) AS cleared
FROM split_lines l LEFT JOIN listed_pairs w USING (credit_card_number, ipv4)
GROUP BY file_id
