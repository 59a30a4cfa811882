SELECT column_name, key_value, count(*) AS fact_rows
FROM (
    SELECT 'product_id' AS column_name, product_id::VARCHAR AS key_value
    FROM staged_facts ANTI JOIN staged_products USING (product_id)
    UNION ALL
    SELECT 'retailer_id', retailer_id::VARCHAR FROM staged_facts ANTI JOIN staged_retailers USING (retailer_id)
    UNION ALL
    SELECT 'sale_date', sale_date::VARCHAR FROM staged_facts ANTI JOIN staged_dates USING (sale_date)
)
WHERE key_value IS NOT NULL
GROUP BY ALL
