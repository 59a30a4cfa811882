WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY retailer_id) AS size
    FROM (SELECT DISTINCT * EXCLUDE sale_id FROM sales_fact WHERE COLUMNS(*) IS NOT NULL)
)
SELECT a.retailer_id AS retailer_a, b.retailer_id AS retailer_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM items AS a JOIN items AS b USING (product_id, sale_date, quantity, price)
WHERE a.retailer_id < b.retailer_id
GROUP BY a.retailer_id, b.retailer_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
