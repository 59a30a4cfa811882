WITH RECURSIVE labels AS (
    SELECT product_id, product_name, brand, sum(amount) AS revenue FROM ${steps/valid_sales} GROUP BY ALL
), links AS (
    SELECT a.product_id AS here, b.product_id AS there
    FROM labels AS a JOIN labels AS b USING (product_name, brand)
    WHERE product_name <> ''
), reached (product_id, other) AS (
    SELECT product_id, product_id FROM labels
    UNION
    SELECT product_id, there FROM reached JOIN links ON other = here
)
SELECT product_id, group_id, count(*) OVER members AS group_size, (sum(revenue) OVER members)::DOUBLE AS group_sales
FROM (SELECT product_id, min(other) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT product_id, sum(revenue) AS revenue FROM labels GROUP BY ALL) USING (product_id)
WINDOW members AS (PARTITION BY group_id)
