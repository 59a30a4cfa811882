WITH totals AS (
    SELECT group_name AS retailer_name, category, name AS product_name, sum(amount) AS revenue
    FROM ${steps/facts} JOIN product_dim USING (product_id) JOIN ${retailer_name_groups} USING (retailer_id)
    GROUP BY ALL
)
SELECT * EXCLUDE revenue, revenue::DOUBLE AS total_sales
FROM totals
QUALIFY revenue = max(revenue) OVER (PARTITION BY retailer_name, category)
