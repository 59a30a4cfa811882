SELECT row_no, cleaned.quantity, if(sales_feed.price LIKE '%-%', 0 - cleaned.price, cleaned.price) AS price
FROM sales_feed JOIN ${clean_columns} AS cleaned USING (row_no)
