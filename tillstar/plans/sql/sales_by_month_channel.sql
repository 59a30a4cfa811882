SELECT month(sale_date)::INTEGER AS month, channel, sum(amount)::DOUBLE AS total_sales,
       sum(quantity)::BIGINT AS total_quantity
FROM ${steps/facts} SEMI JOIN date_dim USING (sale_date) JOIN retailer_dim USING (retailer_id)
GROUP BY ALL
ORDER BY month, channel NULLS LAST
