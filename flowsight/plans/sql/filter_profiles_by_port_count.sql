-- filter_profiles_by_port_count: expected result stated in DuckDB SQL over the site's tables.
WITH profile AS (
  SELECT src_ip,
    count(*) AS flows,
    count(*) FILTER (WHERE action = 'PERMIT') AS permits,
    count(*) FILTER (WHERE action = 'PERMIT' AND protocol = 'TCP') AS permits_tcp,
    count(*) FILTER (WHERE action = 'PERMIT' AND protocol = 'UDP') AS permits_udp,
    count(*) FILTER (WHERE action = 'DENY') AS denies,
    count(DISTINCT dst_port) AS distinct_dst_ports,
    count(DISTINCT src_port) AS distinct_src_ports,
    count(*) FILTER (WHERE dst_port <= 1023) AS well_known_flows,
    count(*) FILTER (WHERE dst_port BETWEEN 1024 AND 49151) AS registered_flows,
    count(*) FILTER (WHERE dst_port >= 49152) AS dynamic_flows
  FROM flow_log
  WHERE src_ip IS NOT NULL
  GROUP BY src_ip
)
SELECT src_ip, flows, permits, permits_tcp, permits_udp, denies, distinct_dst_ports, distinct_src_ports, well_known_flows, registered_flows, dynamic_flows FROM profile WHERE distinct_dst_ports BETWEEN 1024 AND 49151
