WITH sales AS (SELECT * FROM ${steps/csv_sales} WHERE NOT refused)
SELECT report, product_name, month, channel, retailer_name, category, revenue::DOUBLE AS total_sales,
       total_quantity
FROM (
    SELECT 'sales_by_product' AS report, product_name, sum(amount) AS revenue FROM sales GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'sales_by_month_channel' AS report, month(sale_date)::INTEGER AS month, channel,
           sum(amount) AS revenue, sum(quantity)::BIGINT AS total_quantity
    FROM sales GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'top_products' AS report, retailer_name, category, product_name, sum(amount) AS revenue
    FROM sales GROUP BY retailer_name, category, product_name
    QUALIFY revenue = max(revenue) OVER (PARTITION BY retailer_name, category)
)
