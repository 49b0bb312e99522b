"""Column functions: each takes and returns pyspark Columns, so they stay JVM-side."""
