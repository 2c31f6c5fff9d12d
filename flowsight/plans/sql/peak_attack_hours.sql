-- peak_attack_hours: expected result stated in DuckDB SQL over the site's tables.
WITH denied AS (SELECT dst_ip, src_ip, dst_port, ts FROM flow_log
                WHERE action = 'DENY' AND ts IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL),
     begins AS (SELECT DISTINCT dst_ip, ts AS peak_at FROM denied),
     hours AS (SELECT b.dst_ip, b.peak_at, count(DISTINCT d.src_ip) AS sources, count(*) AS denies, count(DISTINCT d.dst_port) AS distinct_dst_ports
               FROM begins b JOIN denied d ON d.dst_ip = b.dst_ip AND d.ts >= b.peak_at AND d.ts < b.peak_at + INTERVAL 1 HOUR
               GROUP BY b.dst_ip, b.peak_at)
SELECT * FROM hours QUALIFY row_number() OVER (PARTITION BY dst_ip ORDER BY sources DESC, peak_at) = 1
