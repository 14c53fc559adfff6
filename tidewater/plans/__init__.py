"""Whole jobs over stored tables: each function takes ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet dataset per input table (see
``tidewater.sources.tables``).  Each function returns a lazy DataFrame.
"""
