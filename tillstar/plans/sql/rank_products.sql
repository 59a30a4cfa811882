SELECT retailer_name, category, product_name, revenue::DOUBLE AS total_sales,
       (rank() OVER (PARTITION BY retailer_name, category ORDER BY revenue DESC))::INTEGER AS sales_rank
FROM ${steps/shelf_totals}
