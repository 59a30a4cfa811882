SELECT retailer_id, coalesce(sum(amount), 0)::DOUBLE AS total_sales
FROM retailer_dim LEFT JOIN ${steps/facts} USING (retailer_id)
GROUP BY retailer_id
ORDER BY coalesce(sum(amount), 0) DESC, retailer_id
