-- exposed_services: expected result stated in DuckDB SQL over the site's tables.
SELECT dst_ip, protocol, dst_port, count(*) AS flows, count(DISTINCT src_ip) AS outside_sources,
       dst_port IN (21, 22, 23, 3306, 3389) AS admin_port
FROM flow_log
WHERE action = 'PERMIT' AND protocol IS NOT NULL AND dst_port IS NOT NULL
  AND (regexp_matches(dst_ip, '^((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.|$)){4}$') AND NOT ends_with(dst_ip, '.') AND regexp_matches(dst_ip, '^(103\.|10\.70\.|159\.84\.|192\.168\.)'))
  AND NOT (regexp_matches(src_ip, '^((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(\.|$)){4}$') AND NOT ends_with(src_ip, '.') AND regexp_matches(src_ip, '^(103\.|10\.70\.|159\.84\.|192\.168\.)'))
GROUP BY dst_ip, protocol, dst_port
