WITH counts AS (
    SELECT 'staged_products' AS table_name, 'not_null' AS rule, count(*) - count(name) AS name
    FROM staged_products
    UNION ALL BY NAME
    SELECT 'staged_products' AS table_name, 'max_length' AS rule,
           count(if(length(COLUMNS(['name', 'brand', 'category'])) > 255, 1, NULL))
    FROM staged_products
    UNION ALL BY NAME
    SELECT 'staged_retailers' AS table_name, 'not_null' AS rule, count(*) - count(name) AS name
    FROM staged_retailers
    UNION ALL BY NAME
    SELECT 'staged_retailers' AS table_name, 'max_length' AS rule,
           count(if(length(COLUMNS(['name', 'location'])) > 255, 1, NULL)),
           count(*) FILTER (length(channel) > 50) AS channel
    FROM staged_retailers
    UNION ALL BY NAME
    SELECT 'staged_dates' AS table_name, 'not_null' AS rule, count(*) - count(COLUMNS(* EXCLUDE sale_date))
    FROM staged_dates
    UNION ALL BY NAME
    SELECT 'staged_dates' AS table_name, 'max_length' AS rule,
           count(*) FILTER (length(day_of_week) > 9) AS day_of_week
    FROM staged_dates
    UNION ALL BY NAME
    SELECT 'staged_facts' AS table_name, 'not_null' AS rule, count(*) - count(COLUMNS(['quantity', 'price']))
    FROM staged_facts
)
SELECT table_name, column_name, rule, violations
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, rule)) INTO NAME column_name VALUE violations)
