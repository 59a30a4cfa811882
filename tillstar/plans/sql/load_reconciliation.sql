SELECT received_at::DATE AS received_date, count(*) AS raw_rows,
       count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
       count(*) FILTER (fate = 'bad_id') AS bad_id,
       count(*) FILTER (fate = 'bad_quantity') AS bad_quantity,
       count(*) FILTER (fate = 'bad_price') AS bad_price,
       count(*) FILTER (fate = 'bad_date') AS bad_date,
       count(*) FILTER (fate IS NULL) AS valid_rows,
       sum(if(fate IS NULL, quantity, 0))::BIGINT AS total_quantity,
       sum(if(fate IS NULL, amount, 0))::DOUBLE AS total_sales
FROM (SELECT *, if(is_first, reason, 'duplicate') AS fate FROM ${steps/cleaned_feed})
GROUP BY ALL
