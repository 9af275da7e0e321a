"""Column expressions for parsing log lines and their timestamp, request and location fields."""
