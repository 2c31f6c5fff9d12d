-- denial_surges: expected result stated in DuckDB SQL over the site's tables.
WITH days AS (SELECT src_ip, CAST(ts AS DATE) AS day, count(*) AS denies FROM flow_log
              WHERE action = 'DENY' AND ts IS NOT NULL AND src_ip IS NOT NULL GROUP BY ALL),
     weeks AS (SELECT d.src_ip, d.day, d.denies, b.n, coalesce(e.denies, 0) AS before
               FROM days d CROSS JOIN range(1, 8) b(n) LEFT JOIN days e ON e.src_ip = d.src_ip AND e.day = d.day - CAST(b.n AS INTEGER)),
     judged AS (SELECT src_ip, day, denies, avg(before) AS usual, stddev_pop(before) AS spread FROM weeks GROUP BY ALL)
SELECT * FROM judged
WHERE denies >= 10 AND denies > usual + 3 * spread + 1e-9
  AND day >= (SELECT min(CAST(ts AS DATE)) FROM flow_log) + 7
