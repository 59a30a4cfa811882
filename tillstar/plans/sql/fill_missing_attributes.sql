WITH counted AS (
    SELECT *,
           count(brand) OVER (PARTITION BY product_id, brand) AS brands,
           count(category) OVER (PARTITION BY product_id, category) AS categories,
           count(channel) OVER (PARTITION BY retailer_id, channel) AS channels,
           count(location) OVER (PARTITION BY retailer_id, location) AS locations
    FROM ${steps/valid_sales}
), filled AS (
    SELECT row_no, product_id, retailer_id,
           coalesce(brand, first(brand) OVER (product ORDER BY brands DESC, brand)) AS brand,
           coalesce(category, first(category) OVER (product ORDER BY categories DESC, category)) AS category,
           coalesce(channel, first(channel) OVER (outlet ORDER BY channels DESC, channel)) AS channel,
           coalesce(location, first(location) OVER (outlet ORDER BY locations DESC, location)) AS location,
           list_count([brand, category, channel, location]) AS given
    FROM counted
    WINDOW product AS (PARTITION BY product_id), outlet AS (PARTITION BY retailer_id)
)
SELECT * EXCLUDE given, (list_count([brand, category, channel, location]) - given)::INTEGER AS filled_fields
FROM filled
