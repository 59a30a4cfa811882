SELECT * REPLACE (price::DOUBLE AS price) FROM sales_fact JOIN date_dim USING (sale_date)
