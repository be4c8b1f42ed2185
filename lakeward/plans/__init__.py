"""The taxi preset: named queries and end-to-end jobs over a folder of Parquet tables.

Every public query function takes ``(spark, tables_dir)`` where ``tables_dir`` holds one
``<table>.parquet`` per input table, and returns a DataFrame.
"""
