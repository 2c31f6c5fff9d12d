-- source_drilldown_summary: expected result stated in DuckDB SQL over the site's tables.
SELECT r.request_id, r.src_ip,
  count(f.src_ip) AS flows,
  count(*) FILTER (WHERE f.action = 'PERMIT') AS permits,
  count(*) FILTER (WHERE f.action = 'DENY') AS denies,
  count(DISTINCT f.rule_id) AS distinct_rules
FROM watch_requests r LEFT JOIN flow_log f ON f.src_ip = r.src_ip
GROUP BY r.request_id, r.src_ip
