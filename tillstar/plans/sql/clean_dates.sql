SELECT row_no, sales_feed.sale_date AS date_text, cleaned.sale_date
FROM sales_feed JOIN ${clean_columns} AS cleaned USING (row_no)
