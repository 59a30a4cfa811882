SELECT year(sale_date)::INTEGER AS year, category AS reported_category, current_category,
       count(DISTINCT product_id) AS product_count, sum(amount)::DOUBLE AS total_sales
FROM (
    SELECT *, first_value(category) OVER (
        PARTITION BY product_id ORDER BY category IS NULL, sale_date DESC, row_no DESC) AS current_category
    FROM ${steps/valid_sales}
)
GROUP BY ALL
