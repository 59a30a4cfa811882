SELECT DISTINCT retailer_id, retailer_name AS name, channel, location FROM ${steps/valid_sales}
