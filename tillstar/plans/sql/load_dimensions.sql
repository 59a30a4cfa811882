SELECT 'product_dim' AS table_name, product_key AS product_id, name, brand, category FROM ${build_product_dim}
UNION ALL BY NAME
SELECT 'retailer_dim' AS table_name, retailer_key AS retailer_id, name, channel, location
FROM ${build_retailer_dim}
UNION ALL BY NAME
SELECT 'date_dim' AS table_name, * FROM ${build_date_dim}
