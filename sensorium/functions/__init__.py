"""Column expressions: value cleaning, time parsing, metric names and statistics."""
