WITH counts AS (
    SELECT 'product_dim' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM product_dim
    UNION ALL BY NAME
    SELECT 'retailer_dim' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM retailer_dim
    UNION ALL BY NAME
    SELECT 'date_dim' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM date_dim
    UNION ALL BY NAME
    SELECT 'sales_fact' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM sales_fact
)
SELECT table_name, column_name, ordinal_position AS position,
       replace(replace(lower(data_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
       row_count, filled_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled_rows)
JOIN information_schema.columns USING (table_name, column_name)
