WITH judged AS (
    SELECT *,
           CASE WHEN key_value IS NULL THEN 'null_key'
                WHEN count(*) OVER (PARTITION BY table_name, key_value) > 1 THEN 'repeated_key'
                WHEN bad_column THEN 'bad_column'
           END AS fault
    FROM (SELECT DISTINCT * FROM ${steps/staged_rows})
), parents AS (
    SELECT * FROM judged WHERE fault IS NULL AND table_name <> 'staged_facts'
), outcomes AS (
    SELECT table_name, coalesce(fault, if(
        product_id IS NOT NULL AND NOT EXISTS (FROM parents WHERE parents.product_id = judged.product_id)
        OR retailer_id IS NOT NULL AND NOT EXISTS (FROM parents WHERE parents.retailer_id = judged.retailer_id)
        OR sale_date IS NOT NULL AND NOT EXISTS (FROM parents WHERE parents.sale_date = judged.sale_date),
        'orphan', 'published')) AS outcome
    FROM judged
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
