"""Column expressions: each function takes and returns pyspark Columns and stays JVM-side."""
