WITH matched AS (
    SELECT *,
           (SELECT min(product_id) FROM product_dim AS stored
            WHERE (stored.name, stored.brand, stored.category)
                IS NOT DISTINCT FROM (sale.product_name, sale.brand, sale.category)) AS old_product,
           (SELECT min(retailer_id) FROM retailer_dim AS stored
            WHERE (stored.name, stored.channel, stored.location)
                IS NOT DISTINCT FROM (sale.retailer_name, sale.channel, sale.location)) AS old_retailer,
           min(row_no) OVER (PARTITION BY product_name, brand, category) AS product_debut,
           min(row_no) OVER (PARTITION BY retailer_name, channel, location) AS retailer_debut
    FROM ${steps/valid_sales} AS sale
)
SELECT * REPLACE (price::DOUBLE AS price), false AS appended FROM sales_fact
UNION ALL
SELECT (SELECT coalesce(max(sale_id), 0) FROM sales_fact) + row_number() OVER (ORDER BY row_no),
       coalesce(old_product, (SELECT coalesce(max(product_id), 0) FROM product_dim)
                             + dense_rank() OVER (PARTITION BY old_product ORDER BY product_debut)),
       coalesce(old_retailer, (SELECT coalesce(max(retailer_id), 0) FROM retailer_dim)
                              + dense_rank() OVER (PARTITION BY old_retailer ORDER BY retailer_debut)),
       sale_date, quantity, price::DOUBLE, true
FROM matched
