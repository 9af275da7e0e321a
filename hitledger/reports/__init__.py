"""Log reports. Each takes DataFrames and returns a DataFrame; the caller handles writing the output."""
