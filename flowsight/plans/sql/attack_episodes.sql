-- attack_episodes: expected result stated in DuckDB SQL over the site's tables.
WITH denied AS (SELECT * FROM flow_log WHERE action = 'DENY' AND ts IS NOT NULL AND src_ip IS NOT NULL),
     marked AS (SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY src_ip ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens FROM denied),
     numbered AS (SELECT *, sum(opens::int) OVER (PARTITION BY src_ip ORDER BY ts RANGE UNBOUNDED PRECEDING) AS episode FROM marked)
SELECT src_ip, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS denies,
       count(DISTINCT dst_ip) AS distinct_dst_ips, count(DISTINCT dst_port) AS distinct_dst_ports
FROM numbered
GROUP BY src_ip, episode
