SELECT product_id, retailer_id, sale_date, lowest::DOUBLE AS price, lag(sale_date) OVER by_day AS previous_date,
       (lag(lowest) OVER by_day)::DOUBLE AS previous_price,
       lowest / nullif(lag(lowest) OVER by_day, 0) AS price_ratio
FROM (SELECT product_id, retailer_id, sale_date, min(price) AS lowest FROM sales_fact GROUP BY ALL)
WHERE COLUMNS(*) IS NOT NULL
WINDOW by_day AS (PARTITION BY product_id, retailer_id ORDER BY sale_date)
QUALIFY lowest <> lag(lowest) OVER by_day
