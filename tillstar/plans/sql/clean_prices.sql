SELECT row_no, sales_feed.price AS price_text, cleaned.price
FROM sales_feed JOIN ${clean_columns} AS cleaned USING (row_no)
