-- source_port_class_mix: expected result stated in DuckDB SQL over the site's tables.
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
), inside AS (
  SELECT w.request_id,
    count(*) FILTER (WHERE f.dst_port BETWEEN 0 AND 1023) AS wk,
    count(*) FILTER (WHERE f.dst_port BETWEEN 1024 AND 49151) AS reg,
    count(*) FILTER (WHERE f.dst_port BETWEEN 49152 AND 65535) AS dyn
  FROM win w JOIN flow_log f ON f.src_ip = w.src_ip
  WHERE f.ts IS NOT NULL AND CAST(f.ts AS DATE) BETWEEN w.w0 AND w.w1
  GROUP BY w.request_id
)
SELECT r.request_id,
  CAST(coalesce(i.wk, 0) AS BIGINT) AS well_known_flows,
  CAST(coalesce(i.reg, 0) AS BIGINT) AS registered_flows,
  CAST(coalesce(i.dyn, 0) AS BIGINT) AS dynamic_flows
FROM watch_requests r LEFT JOIN inside i USING (request_id)
