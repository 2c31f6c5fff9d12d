-- distinct_values: expected result stated in DuckDB SQL over the site's tables.
SELECT DISTINCT 'protocol' AS field, protocol AS value FROM flow_log WHERE protocol IS NOT NULL
UNION ALL SELECT DISTINCT 'action', action FROM flow_log WHERE action IS NOT NULL
UNION ALL SELECT DISTINCT 'in_interface', in_interface FROM flow_log WHERE in_interface IS NOT NULL
UNION ALL SELECT DISTINCT 'src_ip', src_ip FROM flow_log WHERE src_ip IS NOT NULL
