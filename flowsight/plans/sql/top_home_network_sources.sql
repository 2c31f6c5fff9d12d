-- top_home_network_sources: expected result stated in DuckDB SQL over the site's tables.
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
SELECT CAST(row_number() OVER (ORDER BY permits DESC, src_ip) AS INTEGER) AS rank, src_ip, permits
FROM profile WHERE regexp_full_match(src_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')
    AND (CAST(split_part(src_ip, '.', 1) AS INTEGER) = 103
      OR (CAST(split_part(src_ip, '.', 1) AS INTEGER) = 10 AND CAST(split_part(src_ip, '.', 2) AS INTEGER) = 70)
      OR (CAST(split_part(src_ip, '.', 1) AS INTEGER) = 159 AND CAST(split_part(src_ip, '.', 2) AS INTEGER) = 84)
      OR (CAST(split_part(src_ip, '.', 1) AS INTEGER) = 192 AND CAST(split_part(src_ip, '.', 2) AS INTEGER) = 168))
ORDER BY permits DESC, src_ip
LIMIT 10
