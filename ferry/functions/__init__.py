"""Column-level building blocks shared by the operators (pure Spark expressions, no UDFs)."""
