SELECT row_no, sale_id, product_id, product_name, brand, category, retailer_id, retailer_name, channel,
       location, quantity, price::DOUBLE AS price, sale_date
FROM ${steps/cleaned_feed}
