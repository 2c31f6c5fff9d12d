-- export_flows_csv: expected result stated in DuckDB SQL over the site's tables.
SELECT CAST(log_id AS VARCHAR) AS log_id, CAST(ts AS VARCHAR) AS ts, CAST(src_ip AS VARCHAR) AS src_ip, CAST(dst_ip AS VARCHAR) AS dst_ip, CAST(protocol AS VARCHAR) AS protocol, CAST(src_port AS VARCHAR) AS src_port, CAST(dst_port AS VARCHAR) AS dst_port, CAST(rule_id AS VARCHAR) AS rule_id, CAST(action AS VARCHAR) AS action, CAST(in_interface AS VARCHAR) AS in_interface, CAST(out_interface AS VARCHAR) AS out_interface, CAST(log_date AS VARCHAR) AS log_date
FROM flow_log
