SELECT name, sum(amount)::DOUBLE AS total_sales
FROM ${steps/facts} JOIN product_dim USING (product_id)
GROUP BY name
ORDER BY sum(amount) DESC, name
