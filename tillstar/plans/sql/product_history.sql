WITH days AS (
    SELECT *, (product_name, brand, category) AS state
    FROM ${steps/sound_rows}
    QUALIFY row_number() OVER (PARTITION BY product_id, sale_date ORDER BY received_at DESC, row_no DESC) = 1
), changes AS (
    SELECT * FROM days QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY sale_date)
)
SELECT product_id, (row_number() OVER by_date)::INTEGER AS version, product_name, brand, category,
       sale_date AS valid_from, lead(sale_date) OVER by_date AS valid_to
FROM changes
WINDOW by_date AS (PARTITION BY product_id ORDER BY sale_date)
