-- time_bounds: expected result stated in DuckDB SQL over the site's tables.
SELECT min(CAST(ts AS DATE)) AS first_day, max(CAST(ts AS DATE)) AS last_day,
  CAST(max(CAST(ts AS DATE)) - min(CAST(ts AS DATE)) + 1 AS INTEGER) AS days
FROM flow_log
WHERE ts IS NOT NULL
