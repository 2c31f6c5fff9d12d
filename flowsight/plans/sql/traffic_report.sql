-- traffic_report: expected result stated in DuckDB SQL over the site's tables.
  SELECT 'protocol_all' AS report, CAST(rank AS INTEGER) AS rank, CAST(item AS VARCHAR) AS item, flows FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, protocol) AS rank, protocol AS item, count(*) AS flows
    FROM flow_log WHERE protocol IS NOT NULL  GROUP BY protocol
  ) 
  UNION ALL
  SELECT 'protocol_denied' AS report, CAST(rank AS INTEGER) AS rank, CAST(item AS VARCHAR) AS item, flows FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, protocol) AS rank, protocol AS item, count(*) AS flows
    FROM flow_log WHERE protocol IS NOT NULL AND action = 'DENY' GROUP BY protocol
  ) 
  UNION ALL
  SELECT 'protocol_permitted' AS report, CAST(rank AS INTEGER) AS rank, CAST(item AS VARCHAR) AS item, flows FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, protocol) AS rank, protocol AS item, count(*) AS flows
    FROM flow_log WHERE protocol IS NOT NULL AND action = 'PERMIT' GROUP BY protocol
  ) 
  UNION ALL
  SELECT 'destinations' AS report, CAST(rank AS INTEGER) AS rank, CAST(item AS VARCHAR) AS item, flows FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, dst_ip) AS rank, dst_ip AS item, count(*) AS flows
    FROM flow_log WHERE dst_ip IS NOT NULL  GROUP BY dst_ip
  ) WHERE rank <= 5
  UNION ALL
  SELECT 'talkers' AS report, CAST(rank AS INTEGER) AS rank, CAST(item AS VARCHAR) AS item, flows FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, src_ip) AS rank, src_ip AS item, count(*) AS flows
    FROM flow_log WHERE src_ip IS NOT NULL  GROUP BY src_ip
  ) WHERE rank <= 5
  UNION ALL
  SELECT 'permitted_ports' AS report, CAST(rank AS INTEGER) AS rank, CAST(item AS VARCHAR) AS item, flows FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, dst_port) AS rank, dst_port AS item, count(*) AS flows
    FROM flow_log WHERE dst_port IS NOT NULL AND action = 'PERMIT' GROUP BY dst_port
  ) WHERE rank <= 5
  UNION ALL
  SELECT 'denied_ports' AS report, CAST(rank AS INTEGER) AS rank, CAST(item AS VARCHAR) AS item, flows FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, dst_port) AS rank, dst_port AS item, count(*) AS flows
    FROM flow_log WHERE dst_port IS NOT NULL AND action = 'DENY' GROUP BY dst_port
  ) WHERE rank <= 5
  UNION ALL
  SELECT 'admin_sources' AS report, CAST(rank AS INTEGER) AS rank, CAST(item AS VARCHAR) AS item, flows FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, src_ip) AS rank, src_ip AS item, count(*) AS flows
    FROM flow_log WHERE src_ip IS NOT NULL AND action = 'PERMIT' AND dst_port IN (21, 22, 23, 3306, 3389) GROUP BY src_ip
  ) WHERE rank <= 5
  UNION ALL
  SELECT 'admin_targets' AS report, CAST(rank AS INTEGER) AS rank, CAST(item AS VARCHAR) AS item, flows FROM (
    SELECT row_number() OVER (ORDER BY count(*) DESC, dst_ip) AS rank, dst_ip AS item, count(*) AS flows
    FROM flow_log WHERE dst_ip IS NOT NULL AND dst_port IN (21, 22, 23, 3306, 3389) GROUP BY dst_ip
  ) WHERE rank <= 5
