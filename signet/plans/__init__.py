"""Jobs and reports over stored tables: each query takes ``(spark, tables_dir)``.

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``. Query
modules keep their reference SQL (DuckDB dialect, over views named after the
tables) next to the code, for testing.
"""
