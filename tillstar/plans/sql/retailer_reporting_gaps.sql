SELECT retailer_id, sale_date + 1 AS gap_start,
       lead(sale_date) OVER (PARTITION BY retailer_id ORDER BY sale_date) - 1 AS gap_end,
       (gap_end - sale_date)::INTEGER AS gap_days
FROM (SELECT DISTINCT retailer_id, sale_date FROM sales_fact)
WHERE retailer_id IS NOT NULL AND sale_date IS NOT NULL
QUALIFY gap_days >= 28
