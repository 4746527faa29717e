"""Jobs: each function takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the raw tables as ``<name>.parquet``.  Modules whose
queries can be stated in SQL carry that SQL (DuckDB dialect, over views named
like the raw tables) as ``*_SQL`` constants beside the job, as an independent
statement of what the job returns.
"""
