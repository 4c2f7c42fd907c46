"""Table-level operators: DataFrame(s) + spec -> DataFrame."""
