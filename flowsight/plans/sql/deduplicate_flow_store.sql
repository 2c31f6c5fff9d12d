-- deduplicate_flow_store: expected result stated in DuckDB SQL over the site's tables.
SELECT log_id, ts, src_ip, dst_ip, protocol, src_port, dst_port, rule_id, action, in_interface, out_interface, log_date, count(*) AS copies
FROM flow_log
GROUP BY ALL
