SELECT sale_id, amount::DOUBLE AS line_amount FROM ${steps/facts}
