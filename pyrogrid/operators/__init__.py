"""Table-level operators: each takes and returns Spark DataFrames."""
