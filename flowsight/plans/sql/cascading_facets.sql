-- cascading_facets: expected result stated in DuckDB SQL over the site's tables.
  SELECT DISTINCT s.search_id, 'protocol' AS facet, CAST(f.protocol AS VARCHAR) AS value
  FROM saved_searches s JOIN flow_log f ON f.ts IS NOT NULL AND (s.start_minute IS NULL OR f.ts >= s.start_minute) AND (s.end_minute IS NULL OR f.ts < s.end_minute + INTERVAL 1 MINUTE)
  WHERE f.protocol IS NOT NULL
  UNION ALL
  SELECT DISTINCT s.search_id, 'action' AS facet, CAST(f.action AS VARCHAR) AS value
  FROM saved_searches s JOIN flow_log f ON f.ts IS NOT NULL AND (s.start_minute IS NULL OR f.ts >= s.start_minute) AND (s.end_minute IS NULL OR f.ts < s.end_minute + INTERVAL 1 MINUTE) AND (s.protocols IS NULL OR len(s.protocols) = 0 OR coalesce(list_contains(s.protocols, f.protocol), false))
  WHERE f.action IS NOT NULL
  UNION ALL
  SELECT DISTINCT s.search_id, 'src_port' AS facet, CAST(f.src_port AS VARCHAR) AS value
  FROM saved_searches s JOIN flow_log f ON f.ts IS NOT NULL AND (s.start_minute IS NULL OR f.ts >= s.start_minute) AND (s.end_minute IS NULL OR f.ts < s.end_minute + INTERVAL 1 MINUTE) AND (s.protocols IS NULL OR len(s.protocols) = 0 OR coalesce(list_contains(s.protocols, f.protocol), false)) AND (s.actions IS NULL OR len(s.actions) = 0 OR coalesce(list_contains(s.actions, f.action), false))
  WHERE f.src_port IS NOT NULL
  UNION ALL
  SELECT DISTINCT s.search_id, 'dst_port' AS facet, CAST(f.dst_port AS VARCHAR) AS value
  FROM saved_searches s JOIN flow_log f ON f.ts IS NOT NULL AND (s.start_minute IS NULL OR f.ts >= s.start_minute) AND (s.end_minute IS NULL OR f.ts < s.end_minute + INTERVAL 1 MINUTE) AND (s.protocols IS NULL OR len(s.protocols) = 0 OR coalesce(list_contains(s.protocols, f.protocol), false)) AND (s.actions IS NULL OR len(s.actions) = 0 OR coalesce(list_contains(s.actions, f.action), false)) AND f.src_port IS NOT NULL AND (s.src_ports IS NULL OR len(s.src_ports) = 0 OR coalesce(list_contains(s.src_ports, f.src_port), false))
  WHERE f.dst_port IS NOT NULL
  UNION ALL
  SELECT DISTINCT s.search_id, 'src_ip' AS facet, CAST(f.src_ip AS VARCHAR) AS value
  FROM saved_searches s JOIN flow_log f ON f.ts IS NOT NULL AND (s.start_minute IS NULL OR f.ts >= s.start_minute) AND (s.end_minute IS NULL OR f.ts < s.end_minute + INTERVAL 1 MINUTE) AND (s.protocols IS NULL OR len(s.protocols) = 0 OR coalesce(list_contains(s.protocols, f.protocol), false)) AND (s.actions IS NULL OR len(s.actions) = 0 OR coalesce(list_contains(s.actions, f.action), false)) AND f.src_port IS NOT NULL AND (s.src_ports IS NULL OR len(s.src_ports) = 0 OR coalesce(list_contains(s.src_ports, f.src_port), false)) AND f.dst_port IS NOT NULL AND (s.dst_ports IS NULL OR len(s.dst_ports) = 0 OR coalesce(list_contains(s.dst_ports, f.dst_port), false))
  WHERE f.src_ip IS NOT NULL
  UNION ALL
  SELECT DISTINCT s.search_id, 'dst_ip' AS facet, CAST(f.dst_ip AS VARCHAR) AS value
  FROM saved_searches s JOIN flow_log f ON f.ts IS NOT NULL AND (s.start_minute IS NULL OR f.ts >= s.start_minute) AND (s.end_minute IS NULL OR f.ts < s.end_minute + INTERVAL 1 MINUTE) AND (s.protocols IS NULL OR len(s.protocols) = 0 OR coalesce(list_contains(s.protocols, f.protocol), false)) AND (s.actions IS NULL OR len(s.actions) = 0 OR coalesce(list_contains(s.actions, f.action), false)) AND f.src_port IS NOT NULL AND (s.src_ports IS NULL OR len(s.src_ports) = 0 OR coalesce(list_contains(s.src_ports, f.src_port), false)) AND f.dst_port IS NOT NULL AND (s.dst_ports IS NULL OR len(s.dst_ports) = 0 OR coalesce(list_contains(s.dst_ports, f.dst_port), false)) AND f.src_ip IS NOT NULL AND (s.src_ips IS NULL OR len(s.src_ips) = 0 OR coalesce(list_contains(s.src_ips, f.src_ip), false))
  WHERE f.dst_ip IS NOT NULL
