WITH products AS (
    SELECT product_id, min(product_id) OVER (PARTITION BY name, brand, category) AS survivor FROM product_dim
), retailers AS (
    SELECT retailer_id, min(retailer_id) OVER (PARTITION BY name, channel, location) AS survivor FROM retailer_dim
)
SELECT sale_id, coalesce(p.survivor, f.product_id) AS product_id, coalesce(r.survivor, f.retailer_id) AS retailer_id,
       sale_date, quantity, price::DOUBLE AS price, f.product_id AS old_product_id, f.retailer_id AS old_retailer_id
FROM sales_fact AS f
LEFT JOIN products AS p ON p.product_id = f.product_id
LEFT JOIN retailers AS r ON r.retailer_id = f.retailer_id
