SELECT row_no, sale_id, product_id, retailer_id, quantity, price::DOUBLE AS price, sale_date
FROM ${steps/valid_sales}
