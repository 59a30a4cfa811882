SELECT sale_key, row_no, sale_id, product_id, retailer_id, product_key, retailer_key,
       amount::DOUBLE AS line_amount
FROM ${steps/keyed_sales}
