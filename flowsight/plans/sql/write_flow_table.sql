-- write_flow_table: expected result stated in DuckDB SQL over the site's tables.
SELECT log_date, count(*) AS flows FROM flow_log GROUP BY log_date
