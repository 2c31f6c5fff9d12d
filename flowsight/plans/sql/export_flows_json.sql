-- export_flows_json: expected result stated in DuckDB SQL over the site's tables.
SELECT log_id, epoch_ms(ts) AS ts_ms, src_ip, dst_ip, protocol, src_port, dst_port, rule_id, action,
  in_interface, out_interface, strftime(log_date, '%Y-%m-%d') AS log_date
FROM flow_log
