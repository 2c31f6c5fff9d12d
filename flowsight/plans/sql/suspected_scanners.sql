-- suspected_scanners: expected result stated in DuckDB SQL over the site's tables.
SELECT src_ip, count(*) AS flows, count(*) FILTER (WHERE action = 'DENY') AS denies,
       count(DISTINCT (dst_ip, dst_port)) FILTER (WHERE action = 'DENY' AND dst_ip IS NOT NULL AND dst_port IS NOT NULL) AS denied_targets,
       count(DISTINCT (dst_ip, dst_port)) FILTER (WHERE action = 'PERMIT' AND dst_ip IS NOT NULL AND dst_port IS NOT NULL) AS permitted_targets,
       count(DISTINCT dst_ip) AS distinct_dst_ips, count(DISTINCT dst_port) AS distinct_dst_ports,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM flow_log
WHERE src_ip IS NOT NULL
GROUP BY src_ip
HAVING 2 * denies > flows AND denied_targets >= 10
