WITH priced AS (
    SELECT sale_id, product_id, price::DECIMAL(28, 4) AS exact_price, count(*) OVER product AS n,
           row_number() OVER (product ORDER BY price) AS place
    FROM sales_fact
    WHERE product_id IS NOT NULL AND price > 0
    WINDOW product AS (PARTITION BY product_id)
)
SELECT sale_id, product_id, exact_price::DOUBLE AS price, median::DOUBLE AS median_price,
       if(exact_price > median, 'high', 'low') AS direction
FROM priced JOIN (SELECT product_id, exact_price AS median FROM priced WHERE place = (n + 1) // 2) USING (product_id)
WHERE n >= 5 AND (exact_price >= 10 * median OR 10 * exact_price <= median)
