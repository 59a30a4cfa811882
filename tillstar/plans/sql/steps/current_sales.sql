SELECT * FROM ${steps/sound_rows}
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at DESC, row_no DESC) = 1
