-- Every feed row cleaned, with its first fault and its place among its equal copies.
WITH pieces AS (
    SELECT *,
           regexp_replace(coalesce(price, ''), '[^0-9.]', '', 'g') AS figures,
           regexp_extract(quantity, '^[ \t\n\v\f\r]*([+-]?[0-9]+)[ \t\n\v\f\r]*$', 1) AS whole_number,
           string_split(sale_date, '-') AS dmy
    FROM sales_feed
), cleaned AS (
    SELECT row_no, received_at, sale_id, product_id, coalesce(product_name, '') AS product_name,
           nullif(brand, '') AS brand, nullif(category, '') AS category, retailer_id,
           coalesce(retailer_name, '') AS retailer_name, nullif(channel, '') AS channel,
           nullif(location, '') AS location, try_cast(whole_number AS INTEGER) AS quantity,
           CASE WHEN figures = '' THEN 0
                WHEN regexp_full_match(figures, '[0-9]+\.?[0-9]*|\.[0-9]+') THEN try_cast(
                    try_cast(figures AS DECIMAL(38, 4)) AS DECIMAL(18, 4))
           END AS price,
           try_cast(CASE
               WHEN regexp_full_match(sale_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
                   THEN concat(if(dmy[3] >= '69', '19', '20'), dmy[3], '-', dmy[2], '-', dmy[1])
               WHEN regexp_full_match(sale_date, '[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}') THEN sale_date
           END AS DATE) AS sale_date
    FROM pieces
)
SELECT *,
       CASE WHEN NOT coalesce(regexp_full_match(sale_id, '[0-9]+') AND regexp_full_match(product_id, '[0-9]+')
                              AND regexp_full_match(retailer_id, '[0-9]+'), false) THEN 'bad_id'
            WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
            WHEN coalesce(price, 0) <= 0 THEN 'bad_price'
            WHEN sale_date IS NULL THEN 'bad_date'
       END AS reason,
       price::DECIMAL(28, 4) * quantity AS amount,
       row_no = min(row_no) OVER copies AS is_first,
       count(*) OVER copies AS copies,
       min(received_at) OVER copies AS first_received_at
FROM cleaned
WINDOW copies AS (PARTITION BY sale_id, product_id, product_name, brand, category, retailer_id,
                               retailer_name, channel, location, quantity, price, sale_date)
