SELECT sale.retailer_id,
       CASE WHEN sent.price LIKE '%-%' THEN 'minus' WHEN sent.price LIKE '%,%' THEN 'comma'
            WHEN regexp_full_match(sent.price, '[0-9. ]*') THEN 'plain' ELSE 'marked' END AS price_form,
       count(*) AS sale_count, sum(amount)::DOUBLE AS total_sales
FROM ${steps/valid_sales} AS sale JOIN sales_feed AS sent USING (row_no)
GROUP BY ALL
