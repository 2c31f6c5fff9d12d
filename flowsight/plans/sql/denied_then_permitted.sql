-- denied_then_permitted: expected result stated in DuckDB SQL over the site's tables.
WITH flows AS (SELECT * FROM flow_log WHERE ts IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IS NOT NULL),
     denied AS (SELECT src_ip, dst_ip, dst_port, min(ts) AS first_denied_at FROM flows WHERE action = 'DENY' GROUP BY ALL),
     later AS (SELECT d.*, min(f.ts) AS permitted_at FROM denied d JOIN flows f USING (src_ip, dst_ip, dst_port)
               WHERE f.action = 'PERMIT' AND f.ts > d.first_denied_at GROUP BY ALL)
SELECT l.*, count(*) FILTER (WHERE f.action = 'DENY' AND f.ts < l.permitted_at) AS denies_before,
       min(f.rule_id) FILTER (WHERE f.action = 'PERMIT' AND f.ts = l.permitted_at) AS permitted_by
FROM later l JOIN flows f USING (src_ip, dst_ip, dst_port)
GROUP BY ALL
