WITH sales AS ${steps/keyed_sales},
given AS ${table_scan},
loaded AS (
    SELECT 'sales_fact', count(*), coalesce(sum(amount), 0)::DOUBLE FROM sales
    UNION ALL SELECT 'product_dim', count(DISTINCT product_key), NULL FROM sales
    UNION ALL SELECT 'retailer_dim', count(DISTINCT retailer_key), NULL FROM sales
    UNION ALL SELECT 'date_dim', count(DISTINCT sale_date), NULL FROM sales
)
SELECT unnest(['before', 'stopped']) AS phase, * FROM given
UNION ALL SELECT 'restarted', * FROM given WHERE EXISTS (FROM sales WHERE refused)
UNION ALL SELECT 'restarted', * FROM loaded WHERE NOT EXISTS (FROM sales WHERE refused)
