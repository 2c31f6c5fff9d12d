-- find_beacons: expected result stated in DuckDB SQL over the site's tables.
WITH moments AS (SELECT DISTINCT src_ip, dst_ip, dst_port, ts FROM flow_log
                 WHERE action = 'PERMIT' AND ts IS NOT NULL AND src_ip IS NOT NULL AND dst_ip IS NOT NULL AND dst_port IS NOT NULL),
     gaps AS (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY src_ip, dst_ip, dst_port ORDER BY ts)) AS gap FROM moments),
     lists AS (SELECT src_ip, dst_ip, dst_port, count(*) AS contacts, min(ts) AS first_seen, max(ts) AS last_seen,
                      list(gap ORDER BY gap) FILTER (gap IS NOT NULL) AS sorted_gaps
               FROM gaps GROUP BY src_ip, dst_ip, dst_port HAVING count(*) >= 10),
     usual AS (SELECT *, sorted_gaps[contacts // 2] AS middle FROM lists)
SELECT src_ip, dst_ip, dst_port, contacts, first_seen, last_seen, middle / 1000000 AS usual_gap,
       len(list_filter(sorted_gaps, lambda g: 10 * abs(g - middle) <= middle)) AS regular_gaps
FROM usual
