-- scan_earliest_flows: expected result stated in DuckDB SQL over the site's tables.
SELECT log_id, ts, src_ip, dst_ip, protocol, src_port, dst_port, rule_id, action, in_interface, out_interface, log_date, row_number() OVER (ORDER BY ts ASC NULLS LAST, log_id, src_ip ASC NULLS FIRST, dst_ip ASC NULLS FIRST, protocol ASC NULLS FIRST, src_port ASC NULLS FIRST, dst_port ASC NULLS FIRST, rule_id ASC NULLS FIRST, action ASC NULLS FIRST, in_interface ASC NULLS FIRST, out_interface ASC NULLS FIRST, log_date ASC NULLS FIRST) AS position
FROM flow_log
ORDER BY ts ASC NULLS LAST, log_id, src_ip ASC NULLS FIRST, dst_ip ASC NULLS FIRST, protocol ASC NULLS FIRST, src_port ASC NULLS FIRST, dst_port ASC NULLS FIRST, rule_id ASC NULLS FIRST, action ASC NULLS FIRST, in_interface ASC NULLS FIRST, out_interface ASC NULLS FIRST, log_date ASC NULLS FIRST
LIMIT 10000
