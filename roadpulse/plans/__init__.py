"""Job-level plans: each reads a folder of tables and returns the result DataFrame.

Every plan takes ``(spark, tables_dir)`` where ``tables_dir`` holds the
exported topics and tables as ``<name>.parquet``.
"""
