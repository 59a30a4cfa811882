SELECT if(regexp_full_match(retailer_id, '[0-9]+'), retailer_id, NULL) AS retailer_id,
       count(*) AS raw_rows, count(*) FILTER (is_first) AS distinct_rows,
       count(*) FILTER (reason = 'bad_id') AS bad_id,
       count(*) FILTER (coalesce(quantity, 0) <= 0) AS bad_quantity,
       count(*) FILTER (coalesce(price, 0) <= 0) AS bad_price,
       count(*) FILTER (sale_date IS NULL) AS bad_date,
       count(reason) / count(*) AS fault_share
FROM ${steps/cleaned_feed}
GROUP BY 1
