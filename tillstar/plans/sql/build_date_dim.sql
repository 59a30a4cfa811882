SELECT DISTINCT sale_date, day(sale_date)::INTEGER AS day, month(sale_date)::INTEGER AS month,
       year(sale_date)::INTEGER AS year, quarter(sale_date)::INTEGER AS quarter,
       dayname(sale_date) AS day_of_week, week(sale_date)::INTEGER AS week_of_year
FROM ${steps/valid_sales}
