SELECT category, channel, location, grouping(category) = 1 AS all_categories,
       grouping(channel) = 1 AS all_channels, grouping(location) = 1 AS all_locations,
       count(*) AS sale_count, sum(quantity)::BIGINT AS total_quantity, sum(amount)::DOUBLE AS total_sales
FROM ${steps/facts} JOIN product_dim USING (product_id) JOIN retailer_dim USING (retailer_id)
GROUP BY CUBE (category, channel, location)
HAVING sale_count > 0
