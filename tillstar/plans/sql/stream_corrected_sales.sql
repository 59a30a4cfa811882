SELECT product_name, count(*) AS sale_count, sum(quantity)::BIGINT AS total_quantity,
       sum(amount)::DOUBLE AS total_sales
FROM ${steps/current_sales}
GROUP BY ALL
