-- top_admin_sources: expected result stated in DuckDB SQL over the site's tables.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, src_ip) AS INTEGER) AS rank, src_ip, count(*) AS flows
FROM flow_log
WHERE src_ip IS NOT NULL AND action = 'PERMIT' AND dst_port IN (21, 22, 23, 3306, 3389)
GROUP BY src_ip
ORDER BY flows DESC, src_ip
LIMIT 5
