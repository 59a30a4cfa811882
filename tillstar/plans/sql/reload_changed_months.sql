SELECT year(sale_date)::INTEGER AS year, month(sale_date)::INTEGER AS month,
       count(*) FILTER (first_received_at < '2024-12-01') AS rows_before, count(*) AS rows_after,
       rows_before <> rows_after AS rewritten, sum(amount)::DOUBLE AS total_sales
FROM ${steps/valid_sales}
GROUP BY 1, 2
