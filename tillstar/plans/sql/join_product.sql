SELECT sales_fact.* REPLACE (price::DOUBLE AS price), name AS product_name, brand, category
FROM sales_fact JOIN product_dim USING (product_id)
