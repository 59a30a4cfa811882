SELECT name AS retailer_name, channel,
       sum(if(isodow(sale_date) = 1, amount, 0))::DOUBLE AS monday,
       sum(if(isodow(sale_date) = 2, amount, 0))::DOUBLE AS tuesday,
       sum(if(isodow(sale_date) = 3, amount, 0))::DOUBLE AS wednesday,
       sum(if(isodow(sale_date) = 4, amount, 0))::DOUBLE AS thursday,
       sum(if(isodow(sale_date) = 5, amount, 0))::DOUBLE AS friday,
       sum(if(isodow(sale_date) = 6, amount, 0))::DOUBLE AS saturday,
       sum(if(isodow(sale_date) = 7, amount, 0))::DOUBLE AS sunday,
       sum(amount)::DOUBLE AS total_sales
FROM ${steps/facts} JOIN retailer_dim USING (retailer_id)
WHERE sale_date IS NOT NULL
GROUP BY ALL
