SELECT DISTINCT product_id, product_name AS name, brand, category FROM ${steps/valid_sales}
