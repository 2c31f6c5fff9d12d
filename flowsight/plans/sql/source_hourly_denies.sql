-- source_hourly_denies: expected result stated in DuckDB SQL over the site's tables.
SELECT src_ip, date_trunc('hour', ts) AS hour, count(*) AS denies
FROM flow_log
WHERE action = 'DENY' AND src_ip IS NOT NULL AND ts IS NOT NULL
GROUP BY src_ip, date_trunc('hour', ts)
