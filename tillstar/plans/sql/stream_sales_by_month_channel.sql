SELECT month(sale_date)::INTEGER AS month, channel, sum(amount)::DOUBLE AS total_sales,
       sum(quantity)::BIGINT AS total_quantity
FROM ${steps/valid_sales}
GROUP BY ALL
