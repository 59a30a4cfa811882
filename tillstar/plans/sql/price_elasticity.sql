WITH centred AS (
    SELECT category, product_id, ln(price) - avg(ln(price)) OVER product AS x,
           ln(quantity) - avg(ln(quantity)) OVER product AS y
    FROM sales_fact JOIN product_dim USING (product_id)
    WHERE quantity > 0 AND price > 0
    WINDOW product AS (PARTITION BY product_id)
    QUALIFY count(DISTINCT price) OVER product > 1
)
SELECT category, count(*) AS sale_count, count(DISTINCT product_id) AS product_count,
       if(abs(sum(x * y) / sum(x * x)) <= 1e-9, 0, sum(x * y) / sum(x * x)) AS elasticity
FROM centred
GROUP BY ALL
