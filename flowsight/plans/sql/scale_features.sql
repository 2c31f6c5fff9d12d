-- scale_features: expected result stated in DuckDB SQL over the site's tables.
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
), moments AS (
  SELECT avg(flows) AS mean_flows, stddev_pop(flows) AS sd_flows, avg(permits) AS mean_permits, stddev_pop(permits) AS sd_permits, avg(permits_tcp) AS mean_permits_tcp, stddev_pop(permits_tcp) AS sd_permits_tcp, avg(permits_udp) AS mean_permits_udp, stddev_pop(permits_udp) AS sd_permits_udp, avg(denies) AS mean_denies, stddev_pop(denies) AS sd_denies, avg(distinct_dst_ports) AS mean_distinct_dst_ports, stddev_pop(distinct_dst_ports) AS sd_distinct_dst_ports, avg(distinct_src_ports) AS mean_distinct_src_ports, stddev_pop(distinct_src_ports) AS sd_distinct_src_ports, avg(well_known_flows) AS mean_well_known_flows, stddev_pop(well_known_flows) AS sd_well_known_flows, avg(registered_flows) AS mean_registered_flows, stddev_pop(registered_flows) AS sd_registered_flows, avg(dynamic_flows) AS mean_dynamic_flows, stddev_pop(dynamic_flows) AS sd_dynamic_flows FROM profile
)
SELECT src_ip, CASE WHEN sd_flows IS NULL OR sd_flows = 0 THEN 0.0 ELSE (flows - mean_flows) / sd_flows END AS flows,
  CASE WHEN sd_permits IS NULL OR sd_permits = 0 THEN 0.0 ELSE (permits - mean_permits) / sd_permits END AS permits,
  CASE WHEN sd_permits_tcp IS NULL OR sd_permits_tcp = 0 THEN 0.0 ELSE (permits_tcp - mean_permits_tcp) / sd_permits_tcp END AS permits_tcp,
  CASE WHEN sd_permits_udp IS NULL OR sd_permits_udp = 0 THEN 0.0 ELSE (permits_udp - mean_permits_udp) / sd_permits_udp END AS permits_udp,
  CASE WHEN sd_denies IS NULL OR sd_denies = 0 THEN 0.0 ELSE (denies - mean_denies) / sd_denies END AS denies,
  CASE WHEN sd_distinct_dst_ports IS NULL OR sd_distinct_dst_ports = 0 THEN 0.0 ELSE (distinct_dst_ports - mean_distinct_dst_ports) / sd_distinct_dst_ports END AS distinct_dst_ports,
  CASE WHEN sd_distinct_src_ports IS NULL OR sd_distinct_src_ports = 0 THEN 0.0 ELSE (distinct_src_ports - mean_distinct_src_ports) / sd_distinct_src_ports END AS distinct_src_ports,
  CASE WHEN sd_well_known_flows IS NULL OR sd_well_known_flows = 0 THEN 0.0 ELSE (well_known_flows - mean_well_known_flows) / sd_well_known_flows END AS well_known_flows,
  CASE WHEN sd_registered_flows IS NULL OR sd_registered_flows = 0 THEN 0.0 ELSE (registered_flows - mean_registered_flows) / sd_registered_flows END AS registered_flows,
  CASE WHEN sd_dynamic_flows IS NULL OR sd_dynamic_flows = 0 THEN 0.0 ELSE (dynamic_flows - mean_dynamic_flows) / sd_dynamic_flows END AS dynamic_flows
FROM profile, moments
