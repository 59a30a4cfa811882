-- All staged rows in one table, with their key as text and whether they break a column rule.
SELECT 'staged_products' AS table_name, product_id::VARCHAR AS key_value, *,
       name IS NULL OR greatest(length(name), length(brand), length(category)) > 255 AS bad_column
FROM staged_products
UNION ALL BY NAME
SELECT 'staged_retailers' AS table_name, retailer_id::VARCHAR AS key_value, *,
       name IS NULL OR greatest(length(name), length(location)) > 255 OR coalesce(length(channel), 0) > 50
           AS bad_column
FROM staged_retailers
UNION ALL BY NAME
SELECT 'staged_dates' AS table_name, sale_date::VARCHAR AS key_value, *,
       list_count([day, month, year, quarter, week_of_year]) < 5 OR coalesce(length(day_of_week) > 9, true)
           AS bad_column
FROM staged_dates
UNION ALL BY NAME
SELECT 'staged_facts' AS table_name, sale_id::VARCHAR AS key_value, *,
       quantity IS NULL OR price IS NULL AS bad_column
FROM staged_facts
