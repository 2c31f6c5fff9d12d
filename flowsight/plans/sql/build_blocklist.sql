-- build_blocklist: expected result stated in DuckDB SQL over the site's tables.
-- Texts with a colon in the flow log are taken for IPv6 addresses.
WITH sources AS (SELECT src_ip, count(*) FILTER (action = 'DENY') AS denies,
                        2 * count(*) FILTER (action = 'DENY') > count(*)
                        AND count(DISTINCT dst_ip || ' ' || dst_port) FILTER (action = 'DENY') >= 10 AS attacker,
                        regexp_full_match(src_ip, '((25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])') AS v4
                 FROM flow_log WHERE src_ip IS NOT NULL GROUP BY src_ip),
     numbers AS (SELECT *, regexp_extract(src_ip, '^(.*)\.', 1) AS block, CAST(regexp_extract(src_ip, '[0-9]+$') AS INTEGER) AS last FROM sources WHERE v4),
     sizes AS (SELECT a.src_ip, a.block, a.last, a.denies, max(s.free) AS free
               FROM numbers a CROSS JOIN range(0, 9) s(free)
               WHERE a.attacker AND NOT regexp_matches(a.src_ip, '^(103\.|10\.70\.|159\.84\.|192\.168\.)')
                 AND NOT EXISTS (SELECT 1 FROM numbers h WHERE NOT h.attacker AND h.block = a.block AND h.last >> s.free = a.last >> s.free)
               GROUP BY ALL),
     networks AS (SELECT block || '.' || ((last >> free) << free) || '/' || (32 - free) AS network, denies FROM sizes
                  UNION ALL
                  SELECT src_ip || '/128', denies FROM sources WHERE attacker AND NOT v4 AND contains(src_ip, ':'))
SELECT network, count(*) AS attackers, CAST(sum(denies) AS BIGINT) AS denies FROM networks GROUP BY network
