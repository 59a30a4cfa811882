-- The well-formed records of the archived files, numbered by file and line.
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS row_no, file_id,
           fields[list_position(header, 'SaleID')] AS sale_id,
           fields[list_position(header, 'ProductID')] AS product_id,
           fields[list_position(header, 'ProductName')] AS product_name,
           fields[list_position(header, 'Brand')] AS brand,
           fields[list_position(header, 'Category')] AS category,
           fields[list_position(header, 'RetailerID')] AS retailer_id,
           fields[list_position(header, 'RetailerName')] AS retailer_name,
           fields[list_position(header, 'Channel')] AS channel,
           fields[list_position(header, 'Location')] AS location,
           fields[list_position(header, 'Quantity')] AS quantity,
           fields[list_position(header, 'Price')] AS price,
           fields[list_position(header, 'Date')] AS sale_date
    FROM ${steps/csv_records}
    WHERE is_data AND len(fields) = len(header)
)
WHERE COLUMNS(*) IS NOT NULL
