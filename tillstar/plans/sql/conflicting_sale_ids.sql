SELECT sale_id, count(*) AS versions, count(DISTINCT retailer_id) AS retailer_count,
       count(DISTINCT product_id) AS product_count, min(sale_date) AS first_date, max(sale_date) AS last_date,
       sum(amount)::DOUBLE AS total_sales
FROM ${steps/valid_sales}
GROUP BY ALL
HAVING versions > 1
