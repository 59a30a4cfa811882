WITH feed AS ${steps/cleaned_feed},
reread AS (
    SELECT feed.* REPLACE (
        try_cast(concat(sent.sale_date[7:10], '-', sent.sale_date[4:5], '-', sent.sale_date[1:2]) AS DATE)
            AS sale_date)
    FROM feed JOIN sales_feed AS sent USING (row_no)
    WHERE is_first AND reason = 'bad_date'
      AND regexp_full_match(sent.sale_date, '[0-9]{2}(/[0-9]{2}/|\.[0-9]{2}\.|-[0-9]{2}-)[1-9][0-9]{3}')
)
SELECT row_no, sale_id, product_id, product_name, brand, category, retailer_id, retailer_name, channel,
       location, quantity, price::DOUBLE AS price, sale_date,
       bool_or(reason IS NULL) OVER (
           PARTITION BY sale_id, product_id, product_name, brand, category, retailer_id, retailer_name,
                        channel, location, quantity, price, sale_date) AS already_loaded
FROM (SELECT * FROM reread WHERE sale_date IS NOT NULL UNION ALL SELECT * FROM feed WHERE reason IS NULL)
QUALIFY reason = 'bad_date'
