SELECT load_id, table_name,
       count(*) FILTER (NOT is_blank) AS line_count,
       count(*) FILTER (is_bad) AS bad_lines,
       min(line_no) FILTER (is_bad) AS first_bad_line,
       if(bad_lines > 0, 'rejected', 'loaded') AS load_status,
       if(bad_lines > 0, 0, line_count) AS rows_loaded
FROM ${checked_lines}
GROUP BY load_id, table_name
