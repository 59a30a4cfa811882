SELECT product_name, brand, category, retailer_name, channel, location, sale_date,
       dayname(sale_date) AS day_of_week, week(sale_date)::INTEGER AS week_of_year, quantity,
       price::DOUBLE AS price
FROM ${steps/csv_sales}
WHERE NOT refused
