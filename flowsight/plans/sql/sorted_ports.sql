-- sorted_ports: expected result stated in DuckDB SQL over the site's tables.
SELECT field, CAST(row_number() OVER (PARTITION BY field ORDER BY port) AS INTEGER) AS position, port FROM (
  SELECT DISTINCT 'src_port' AS field, src_port AS port FROM flow_log WHERE src_port IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'dst_port', dst_port FROM flow_log WHERE dst_port IS NOT NULL
)
