-- source_destination_fanout: expected result stated in DuckDB SQL over the site's tables.
SELECT src_ip, CAST(ts AS DATE) AS day, count(DISTINCT dst_ip) AS distinct_dst_ips,
       count(DISTINCT dst_port) AS distinct_dst_ports, count(*) AS flows
FROM flow_log
WHERE src_ip IS NOT NULL AND ts IS NOT NULL
GROUP BY src_ip, CAST(ts AS DATE)
