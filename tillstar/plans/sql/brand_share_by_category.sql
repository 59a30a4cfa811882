WITH brands AS (
    SELECT year(sale_date)::INTEGER AS year, quarter(sale_date)::INTEGER AS quarter, category, brand,
           sum(amount) AS revenue
    FROM ${steps/facts} JOIN product_dim USING (product_id)
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE revenue, revenue::DOUBLE AS total_sales,
       revenue / nullif(sum(revenue) OVER market, 0) AS market_share,
       (rank() OVER (market ORDER BY revenue DESC))::INTEGER AS brand_rank
FROM brands
WINDOW market AS (PARTITION BY year, quarter, category)
