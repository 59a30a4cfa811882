SELECT table_name, key_value, count(*) AS row_count
FROM ${steps/staged_rows}
GROUP BY ALL
HAVING row_count > 1 OR key_value IS NULL
