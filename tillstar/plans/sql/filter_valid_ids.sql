SELECT row_no, sale_id, product_id, retailer_id
FROM sales_feed
WHERE regexp_full_match(product_id, '[0-9]+') AND regexp_full_match(retailer_id, '[0-9]+')
