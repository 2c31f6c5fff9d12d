-- rule_conflicts: expected result stated in DuckDB SQL over the site's tables.
WITH used AS (SELECT DISTINCT src_ip, dst_ip, protocol, dst_port, rule_id, action FROM flow_log
              WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL AND protocol IS NOT NULL AND dst_port IS NOT NULL AND rule_id IS NOT NULL)
SELECT p.rule_id AS permit_rule, d.rule_id AS deny_rule, count(*) AS connections
FROM used p JOIN used d USING (src_ip, dst_ip, protocol, dst_port)
WHERE p.action = 'PERMIT' AND d.action = 'DENY'
GROUP BY ALL
