SELECT DISTINCT product_key, product_id, product_name AS name, brand, category FROM ${steps/keyed_sales}
