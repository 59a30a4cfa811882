WITH months AS (
    SELECT category, channel, year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
           sum(amount) AS revenue
    FROM ${steps/facts} JOIN product_dim USING (product_id) JOIN retailer_dim USING (retailer_id)
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.* EXCLUDE revenue, this.revenue::DOUBLE AS total_sales,
       (sum(this.revenue) OVER (PARTITION BY this.category, this.channel, this.year ORDER BY this.month))::DOUBLE
           AS ytd_sales,
       earlier.revenue::DOUBLE AS prior_sales, this.revenue / nullif(earlier.revenue, 0) AS sales_ratio
FROM months AS this
LEFT JOIN months AS earlier
    ON (this.category, this.channel, this.year - 1, this.month)
        IS NOT DISTINCT FROM (earlier.category, earlier.channel, earlier.year, earlier.month)
