"""Jobs that modify the warehouse: full loads, incremental loads, corrections and repairs."""
