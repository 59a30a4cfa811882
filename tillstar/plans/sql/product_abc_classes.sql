WITH ordered AS (
    SELECT *, row_number() OVER best_first AS position, sum(revenue) OVER best_first AS cumulative,
           sum(revenue) OVER () AS everything
    FROM (SELECT product_id, sum(amount) AS revenue FROM ${steps/facts} GROUP BY ALL)
    WHERE product_id IS NOT NULL AND revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, position, revenue::DOUBLE AS total_sales, cumulative / everything AS cumulative_share,
       CASE WHEN 100 * (cumulative - revenue) < 80 * everything THEN 'A'
            WHEN 100 * (cumulative - revenue) < 95 * everything THEN 'B' ELSE 'C' END AS abc_class
FROM ordered
