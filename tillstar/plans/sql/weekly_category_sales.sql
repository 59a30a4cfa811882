WITH sold AS (
    SELECT category, date_trunc('week', sale_date)::DATE AS monday, sum(amount) AS revenue, sum(quantity) AS units
    FROM ${steps/facts} JOIN product_dim USING (product_id) SEMI JOIN date_dim USING (sale_date)
    GROUP BY ALL
), grid AS (
    SELECT category, unnest((SELECT list(DISTINCT date_trunc('week', sale_date)::DATE) FROM date_dim)) AS week_start
    FROM (SELECT DISTINCT category FROM sold)
)
SELECT grid.category, week_start, isoyear(week_start)::INTEGER AS iso_year, week(week_start)::INTEGER AS iso_week,
       coalesce(revenue, 0)::DOUBLE AS total_sales, coalesce(units, 0)::BIGINT AS total_quantity
FROM grid LEFT JOIN sold ON grid.category IS NOT DISTINCT FROM sold.category AND week_start = monday
