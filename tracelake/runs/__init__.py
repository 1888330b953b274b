"""Runnable jobs over a folder of warehouse tables.

Each function takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns the resulting DataFrame.  Where a
result can be stated in SQL, a DuckDB statement over the same tables sits
beside the function as a constant named ``<JOB>_SQL``; the tests compare the
two.
"""
