WITH first_attempt AS (
    WITH staged_products AS (FROM product_dim), staged_retailers AS (FROM retailer_dim),
         staged_dates AS (FROM date_dim), staged_facts AS (FROM sales_fact)
    SELECT 1 AS attempt, * FROM ${steps/staged_bad_rows}
)
SELECT attempt, target AS table_name, offered_rows, bad_rows, published,
       coalesce(arg_max(offered_rows, attempt) FILTER (published) OVER (PARTITION BY target ORDER BY attempt), 0)
           AS visible_rows
FROM (FROM first_attempt UNION ALL SELECT 2, * FROM ${steps/staged_bad_rows})
