WITH counts AS (
    SELECT attribute, if(attribute IN ('product_name', 'brand', 'category'), product_id, retailer_id) AS source_id,
           value, count(*) AS n
    FROM ${steps/valid_sales}
    UNPIVOT (value FOR attribute IN (product_name, brand, category, retailer_name, channel, location))
    WHERE value <> ''
    GROUP BY ALL
)
SELECT attribute, source_id, count(*) AS value_count, sum(n)::BIGINT AS filled_rows,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_rows
FROM counts
GROUP BY ALL
HAVING value_count > 1
