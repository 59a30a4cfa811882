WITH listings AS (
    SELECT product_id, retailer_id, year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
           sum(amount) AS revenue
    FROM ${steps/facts}
    WHERE COLUMNS(['product_id', 'retailer_id', 'sale_date']) IS NOT NULL AND quantity > 0 AND price > 0
    GROUP BY ALL
), weighted AS (
    SELECT *, sum(revenue) OVER (PARTITION BY year, month, retailer_id) AS outlet_revenue,
           sum(revenue) OVER market AS market_revenue, count(DISTINCT retailer_id) OVER market AS outlets
    FROM listings
    WINDOW market AS (PARTITION BY year, month)
)
SELECT product_id, year, month, count(*) AS retailer_count, count(*) / max(outlets) AS numeric_distribution,
       sum(outlet_revenue) / max(market_revenue) AS weighted_distribution
FROM weighted
GROUP BY ALL
