SELECT table_name AS tbl, latest_date AS latest FROM ${table_coverage} ORDER BY 2 DESC NULLS LAST, 1
