WITH months AS (
    SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month, channel,
           count(*) AS sale_count, count(*) FILTER (delay > 7) AS late_count, list(delay ORDER BY delay) AS delays
    FROM (SELECT *, (first_received_at::DATE - sale_date)::INTEGER AS delay FROM ${steps/valid_sales})
    GROUP BY ALL
)
SELECT * EXCLUDE delays, delays[(sale_count + 1) // 2] AS median_delay,
       delays[(95 * sale_count + 99) // 100] AS p95_delay, delays[-1] AS max_delay
FROM months
