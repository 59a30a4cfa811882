SELECT * FROM retailer_dim ORDER BY channel NULLS LAST, location NULLS LAST, retailer_id
