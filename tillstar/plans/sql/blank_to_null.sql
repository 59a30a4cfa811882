SELECT row_no, brand, category, channel, location FROM ${clean_columns}
