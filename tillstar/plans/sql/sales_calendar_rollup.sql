SELECT channel,
       CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all'
           END AS period_level,
       year, quarter, month, sum(amount)::DOUBLE AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       count(DISTINCT retailer_id) AS retailer_count
FROM (
    SELECT *, year(sale_date)::INTEGER AS year, quarter(sale_date)::INTEGER AS quarter,
           month(sale_date)::INTEGER AS month
    FROM ${steps/facts} JOIN retailer_dim USING (retailer_id)
    WHERE sale_date IS NOT NULL
)
GROUP BY channel, ROLLUP (year, quarter, month)
