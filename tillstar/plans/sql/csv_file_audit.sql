WITH files AS (
    SELECT file_id, coalesce(any_value(header), []) AS names,
           ['SaleID', 'ProductID', 'ProductName', 'Brand', 'Category', 'RetailerID', 'RetailerName',
            'Channel', 'Location', 'Quantity', 'Price', 'Date'] AS required,
           count(*) FILTER (is_data) AS record_count,
           count(*) FILTER (len(fields) < len(header)) AS short_records,
           count(*) FILTER (len(fields) > len(header)) AS long_records
    FROM (SELECT DISTINCT file_id FROM feed_lines) LEFT JOIN ${steps/csv_records} USING (file_id)
    GROUP BY file_id
)
SELECT file_id, list_has_all(names, required) AS accepted,
       len([name FOR name IN required IF NOT list_contains(names, name)])::INTEGER AS missing_columns,
       len([name FOR name IN names IF NOT list_contains(required, name)])::INTEGER AS extra_columns,
       record_count, short_records, long_records
FROM files
