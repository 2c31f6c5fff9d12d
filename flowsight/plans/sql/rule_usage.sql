-- rule_usage: expected result stated in DuckDB SQL over the site's tables.
SELECT rule_id, count(*) AS flows,
  count(*) FILTER (WHERE action = 'PERMIT') AS permits,
  count(*) FILTER (WHERE action = 'DENY') AS denies,
  count(DISTINCT src_ip) AS sources
FROM flow_log
WHERE rule_id IS NOT NULL
GROUP BY rule_id
