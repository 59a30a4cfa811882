SELECT 'sales_fact' AS table_name, count(*) AS row_count, coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM ${steps/facts}
UNION ALL SELECT 'product_dim', count(*), NULL FROM product_dim
UNION ALL SELECT 'retailer_dim', count(*), NULL FROM retailer_dim
UNION ALL SELECT 'date_dim', count(*), NULL FROM date_dim
