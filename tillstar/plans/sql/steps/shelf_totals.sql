SELECT retailer_dim.name AS retailer_name, category, product_dim.name AS product_name, sum(amount) AS revenue
FROM ${steps/facts} JOIN product_dim USING (product_id) JOIN retailer_dim USING (retailer_id)
GROUP BY ALL
