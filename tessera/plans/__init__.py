"""End-to-end jobs. Each takes ``(spark, tables_dir)`` and returns one result DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``. Jobs that must
persist a table (clean tables, quarantine tables, models) write it under the session's shared
checkpoint folder and return what they read back from storage.
"""
