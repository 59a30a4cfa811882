WITH orphans AS ${check_foreign_keys},
judged AS (
    SELECT table_name,
           bad_column OR key_value IS NULL OR count(*) OVER (PARTITION BY table_name, key_value) > 1
           OR product_id::VARCHAR IN (SELECT key_value FROM orphans WHERE column_name = 'product_id')
           OR retailer_id::VARCHAR IN (SELECT key_value FROM orphans WHERE column_name = 'retailer_id')
           OR sale_date::VARCHAR IN (SELECT key_value FROM orphans WHERE column_name = 'sale_date') AS bad
    FROM ${steps/staged_rows}
)
SELECT target, count(judged.table_name) AS offered_rows, count(*) FILTER (bad) AS bad_rows,
       sum(bad_rows) OVER () = 0 AS published
FROM (VALUES ('staged_products', 'product_dim'), ('staged_retailers', 'retailer_dim'),
             ('staged_dates', 'date_dim'), ('staged_facts', 'sales_fact')) AS names (table_name, target)
LEFT JOIN judged USING (table_name)
GROUP BY target
