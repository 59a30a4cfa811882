WITH totals AS (
    SELECT retailer_name, category, product_name,
           sum(amount) FILTER (first_received_at < '2024-07-01') AS old_total, sum(amount) AS new_total
    FROM ${steps/valid_sales}
    GROUP BY ALL
)
SELECT retailer_name, category, product_name,
       CASE WHEN old_total = max(old_total) OVER shelf AND new_total = max(new_total) OVER shelf THEN 'kept'
            WHEN old_total = max(old_total) OVER shelf THEN 'lost'
            WHEN new_total = max(new_total) OVER shelf THEN 'gained'
       END AS status,
       old_total::DOUBLE AS old_sales, new_total::DOUBLE AS new_sales
FROM totals
WINDOW shelf AS (PARTITION BY retailer_name, category)
QUALIFY status IS NOT NULL
