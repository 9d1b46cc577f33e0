"""The jobs a user runs; each takes ``(spark, tables_dir)`` and returns a DataFrame."""
