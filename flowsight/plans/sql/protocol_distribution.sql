-- protocol_distribution: expected result stated in DuckDB SQL over the site's tables.
SELECT protocol, count(*) AS flows,
  count(*) FILTER (WHERE action = 'DENY') AS denied,
  count(*) FILTER (WHERE action = 'PERMIT') AS permitted
FROM flow_log
WHERE protocol IS NOT NULL
GROUP BY protocol
