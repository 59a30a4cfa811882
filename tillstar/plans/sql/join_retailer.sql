SELECT sales_fact.* REPLACE (price::DOUBLE AS price), name AS retailer_name, channel, location
FROM sales_fact JOIN retailer_dim USING (retailer_id)
