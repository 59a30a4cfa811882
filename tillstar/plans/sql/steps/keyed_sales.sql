-- The valid sales with their generated keys, and whether over-long text refuses their load.
WITH sales AS (
    SELECT *,
           min(row_no) OVER (PARTITION BY product_id, product_name, brand, category) AS product_debut,
           min(row_no) OVER (PARTITION BY retailer_id, retailer_name, channel, location) AS retailer_debut,
           greatest(length(product_name), length(brand), length(category), length(retailer_name),
                    length(location)) > 255 OR coalesce(length(channel), 0) > 50 AS too_long
    FROM ${steps/valid_sales}
)
SELECT *,
       row_number() OVER (ORDER BY row_no) AS sale_key,
       dense_rank() OVER (ORDER BY product_debut) AS product_key,
       dense_rank() OVER (ORDER BY retailer_debut) AS retailer_key,
       bool_or(too_long) OVER () AS refused
FROM sales
