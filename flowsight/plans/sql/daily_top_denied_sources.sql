-- daily_top_denied_sources: expected result stated in DuckDB SQL over the site's tables.
WITH counts AS (
  SELECT CAST(ts AS DATE) AS day, src_ip, count(*) AS denies
  FROM flow_log
  WHERE action = 'DENY' AND src_ip IS NOT NULL AND ts IS NOT NULL
  GROUP BY CAST(ts AS DATE), src_ip
)
SELECT day, CAST(rank AS INTEGER) AS rank, src_ip, denies FROM (
  SELECT day, row_number() OVER (PARTITION BY day ORDER BY denies DESC, src_ip) AS rank, src_ip, denies FROM counts
) WHERE rank <= 5
