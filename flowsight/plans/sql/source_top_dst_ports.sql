-- source_top_dst_ports: expected result stated in DuckDB SQL over the site's tables.
WITH sel AS (SELECT r.request_id, f.* FROM watch_requests r JOIN flow_log f ON f.src_ip = r.src_ip), counts AS (
  SELECT request_id, dst_port AS port, count(*) AS flows FROM sel WHERE dst_port IS NOT NULL GROUP BY request_id, dst_port
)
SELECT request_id, CAST(rank AS INTEGER) AS rank, port, flows FROM (
  SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY flows DESC, port) AS rank, port, flows FROM counts
) WHERE rank <= 5
