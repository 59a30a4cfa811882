-- The valid sales of the archived files, which stand in for the feed here.
WITH sales_feed AS (SELECT NULL::TIMESTAMP AS received_at, * FROM ${steps/csv_feed})
SELECT * FROM ${steps/keyed_sales}
