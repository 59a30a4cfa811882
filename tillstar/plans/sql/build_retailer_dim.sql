SELECT DISTINCT retailer_key, retailer_id, retailer_name AS name, channel, location FROM ${steps/keyed_sales}
