SELECT *, price::DECIMAL(28, 4) * quantity AS amount FROM sales_fact
