SELECT * EXCLUDE row_no FROM ${steps/csv_feed}
