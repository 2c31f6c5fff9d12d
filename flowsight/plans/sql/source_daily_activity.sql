-- source_daily_activity: expected result stated in DuckDB SQL over the site's tables.
WITH bounds AS (
  SELECT r.request_id, r.src_ip, r.first_day, r.last_day,
    min(CAST(f.ts AS DATE)) AS d0, max(CAST(f.ts AS DATE)) AS d1
  FROM watch_requests r LEFT JOIN flow_log f ON f.src_ip = r.src_ip
  GROUP BY r.request_id, r.src_ip, r.first_day, r.last_day
), win AS (
  SELECT request_id, src_ip,
    CASE WHEN d0 IS NULL THEN NULL ELSE coalesce(first_day, d0) END AS w0,
    CASE WHEN d0 IS NULL THEN NULL ELSE coalesce(last_day, d1) END AS w1
  FROM bounds
)
SELECT w.request_id, CAST(f.ts AS DATE) AS day,
  count(*) FILTER (WHERE f.action = 'PERMIT') AS permits,
  count(*) FILTER (WHERE f.action = 'DENY') AS denies
FROM win w JOIN flow_log f ON f.src_ip = w.src_ip
WHERE f.ts IS NOT NULL AND f.action IS NOT NULL AND CAST(f.ts AS DATE) BETWEEN w.w0 AND w.w1
GROUP BY w.request_id, CAST(f.ts AS DATE)
