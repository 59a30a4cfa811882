SELECT retailer_name, category, product_name, revenue::DOUBLE AS total_sales
FROM ${steps/shelf_totals}
QUALIFY revenue = max(revenue) OVER (PARTITION BY retailer_name, category)
ORDER BY retailer_name, category NULLS LAST, product_name
