"""Reading the raw exports and cursor-driven scans over them."""
