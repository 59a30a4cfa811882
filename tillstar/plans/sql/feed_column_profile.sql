WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM sales_feed UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, received_at))))
    GROUP BY ALL
), names AS (
    SELECT unnest(['sale_id', 'product_id', 'product_name', 'brand', 'category', 'retailer_id', 'retailer_name',
                   'channel', 'location', 'quantity', 'price', 'sale_date']) AS column_name
)
SELECT column_name,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_rows,
       count(*) FILTER (value <> '') AS distinct_values,
       coalesce(max(length(value)), 0)::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value <> '') AS top_value,
       coalesce(max(n) FILTER (value <> ''), 0) AS top_rows
FROM names LEFT JOIN counts USING (column_name)
GROUP BY ALL
