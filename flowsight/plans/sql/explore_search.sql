-- explore_search: expected result stated in DuckDB SQL over the site's tables.
WITH matches AS (
  SELECT s.search_id, s.row_cap, f.log_id, f.ts, f.src_ip, f.dst_ip, f.protocol, f.src_port, f.dst_port, f.rule_id, f.action
  FROM saved_searches s JOIN flow_log f ON
    f.ts IS NOT NULL AND (s.start_minute IS NULL OR f.ts >= s.start_minute) AND (s.end_minute IS NULL OR f.ts < s.end_minute + INTERVAL 1 MINUTE)
    AND f.src_port IS NOT NULL AND f.dst_port IS NOT NULL AND f.src_ip IS NOT NULL AND f.dst_ip IS NOT NULL
    AND (s.protocols IS NULL OR len(s.protocols) = 0 OR coalesce(list_contains(s.protocols, f.protocol), false)) AND (s.actions IS NULL OR len(s.actions) = 0 OR coalesce(list_contains(s.actions, f.action), false))
    AND (s.src_ports IS NULL OR len(s.src_ports) = 0 OR coalesce(list_contains(s.src_ports, f.src_port), false)) AND (s.dst_ports IS NULL OR len(s.dst_ports) = 0 OR coalesce(list_contains(s.dst_ports, f.dst_port), false))
    AND (s.src_ips IS NULL OR len(s.src_ips) = 0 OR coalesce(list_contains(s.src_ips, f.src_ip), false)) AND (s.dst_ips IS NULL OR len(s.dst_ips) = 0 OR coalesce(list_contains(s.dst_ips, f.dst_ip), false))
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY ts, log_id, src_ip ASC NULLS FIRST, dst_ip ASC NULLS FIRST, protocol ASC NULLS FIRST, src_port ASC NULLS FIRST, dst_port ASC NULLS FIRST, rule_id ASC NULLS FIRST, action ASC NULLS FIRST) AS position FROM matches
)
SELECT search_id, position, log_id, ts, src_ip, dst_ip, protocol, src_port, dst_port, rule_id, action FROM numbered WHERE row_cap IS NULL OR position <= row_cap
