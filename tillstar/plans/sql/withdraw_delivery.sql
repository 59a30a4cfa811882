WITH other_deliveries AS (
    SELECT (sale_id, product_id, product_name, brand, category, retailer_id, retailer_name, channel, location,
            quantity, price, sale_date) AS sale
    FROM ${steps/sound_rows}
    WHERE received_at < '2024-03-01' OR received_at >= '2024-04-01'
)
SELECT sale_key AS sale_id, product_key AS product_id, retailer_key AS retailer_id, product_name,
       retailer_name, sale_date, quantity, price::DOUBLE AS price
FROM ${steps/keyed_sales} AS s
SEMI JOIN other_deliveries
    ON sale IS NOT DISTINCT FROM (s.sale_id, s.product_id, product_name, brand, category, s.retailer_id,
                                  retailer_name, channel, location, quantity, s.price, sale_date)
