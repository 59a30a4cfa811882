SELECT row_no, sale_id, product_id, retailer_id, sale_date, quantity, price::DOUBLE AS price,
       count(DISTINCT product_key) OVER (PARTITION BY product_id) AS product_rows,
       count(DISTINCT retailer_key) OVER (PARTITION BY retailer_id) AS retailer_rows
FROM ${steps/keyed_sales}
