SELECT row_no, sale_id, sale_key FROM ${steps/keyed_sales}
