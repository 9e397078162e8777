SELECT prefix, length(prefix)::INTEGER AS prefix_length, probe_order::INTEGER AS probe_order,
       rule_no, vendor
FROM rule_entries
QUALIFY rule_no = max(rule_no) OVER (PARTITION BY prefix)
