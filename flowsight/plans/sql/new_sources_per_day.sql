-- new_sources_per_day: expected result stated in DuckDB SQL over the site's tables.
WITH per_day AS (
  SELECT src_ip, CAST(ts AS DATE) AS day, count(*) AS flows, count(*) FILTER (WHERE action = 'DENY') AS denies
  FROM flow_log
  WHERE src_ip IS NOT NULL AND ts IS NOT NULL
  GROUP BY src_ip, CAST(ts AS DATE)
)
SELECT day, src_ip, flows, denies
FROM per_day p
WHERE day = (SELECT min(day) FROM per_day q WHERE q.src_ip = p.src_ip)
