SELECT * FROM ${steps/sound_rows} WHERE is_first
