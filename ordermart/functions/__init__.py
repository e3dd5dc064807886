"""Column expressions built from ``pyspark.sql.functions``; no Python UDFs."""
