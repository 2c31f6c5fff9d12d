-- source_protocol_mix: expected result stated in DuckDB SQL over the site's tables.
WITH sel AS (SELECT r.request_id, f.* FROM watch_requests r JOIN flow_log f ON f.src_ip = r.src_ip)
SELECT request_id, protocol, count(*) AS flows
FROM sel
WHERE protocol IS NOT NULL
GROUP BY request_id, protocol
