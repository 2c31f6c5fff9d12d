-- interface_daily_traffic: expected result stated in DuckDB SQL over the site's tables.
SELECT in_interface, CAST(ts AS DATE) AS day, count(*) AS flows,
  count(*) FILTER (WHERE action = 'PERMIT') AS permits,
  count(*) FILTER (WHERE action = 'DENY') AS denies
FROM flow_log
WHERE in_interface IS NOT NULL AND ts IS NOT NULL
GROUP BY in_interface, CAST(ts AS DATE)
