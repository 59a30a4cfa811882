SELECT sale_key AS sale_id, product_key AS product_id, retailer_key AS retailer_id, sale_date, quantity,
       price::DOUBLE AS price
FROM ${steps/keyed_sales}
