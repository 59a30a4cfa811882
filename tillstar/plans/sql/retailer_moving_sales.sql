SELECT retailer_id, sale_date, revenue::DOUBLE AS day_sales,
       (sum(revenue) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DOUBLE AS sales_7d,
       (sum(revenue) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING))::DOUBLE AS sales_28d,
       (sum(revenue) OVER by_day)::DOUBLE AS running_sales
FROM (SELECT retailer_id, sale_date, sum(amount) AS revenue FROM ${steps/facts} GROUP BY ALL)
WHERE retailer_id IS NOT NULL AND sale_date IS NOT NULL
WINDOW by_day AS (PARTITION BY retailer_id ORDER BY sale_date)
