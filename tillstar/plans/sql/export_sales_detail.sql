SELECT sale_id, product_dim.name AS product_name, brand, category, retailer_dim.name AS retailer_name,
       channel, location, date_dim.*, quantity, price::DOUBLE AS price, amount::DOUBLE AS line_amount
FROM ${steps/facts}
JOIN product_dim USING (product_id) JOIN retailer_dim USING (retailer_id) JOIN date_dim USING (sale_date)
