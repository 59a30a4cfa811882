SELECT sale_key AS sale_id, product_key AS product_id, retailer_key AS retailer_id, product_name,
       retailer_name, sale_date, quantity, price::DOUBLE AS price
FROM ${steps/keyed_sales}
WHERE NOT refused
