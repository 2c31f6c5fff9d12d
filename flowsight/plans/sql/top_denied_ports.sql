-- top_denied_ports: expected result stated in DuckDB SQL over the site's tables.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, dst_port) AS INTEGER) AS rank, dst_port, count(*) AS flows
FROM flow_log
WHERE dst_port IS NOT NULL AND action = 'DENY'
GROUP BY dst_port
ORDER BY flows DESC, dst_port
LIMIT 5
