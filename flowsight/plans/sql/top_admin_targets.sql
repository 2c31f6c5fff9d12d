-- top_admin_targets: expected result stated in DuckDB SQL over the site's tables.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, dst_ip) AS INTEGER) AS rank, dst_ip, count(*) AS flows
FROM flow_log
WHERE dst_ip IS NOT NULL AND dst_port IN (21, 22, 23, 3306, 3389)
GROUP BY dst_ip
ORDER BY flows DESC, dst_ip
LIMIT 5
