SELECT table_name, column_name, data_type, column_name = 'snapshot_date' AS is_partition,
       count(content) AS row_count,
       count(*) FILTER (json_type(content, '$.' || column_name) = 'NULL') AS null_count
FROM ${stored_columns} LEFT JOIN ${stored_rows} USING (table_name)
GROUP BY ALL
