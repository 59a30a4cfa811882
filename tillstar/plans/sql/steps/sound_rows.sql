SELECT * FROM ${steps/cleaned_feed} WHERE reason IS NULL
