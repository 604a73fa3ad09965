"""Predefined queries for every job and report, each taking a Spark session and a data folder.

The folder is read-only and holds one ``NAME.parquet`` file or directory per table in
:data:`txrisk.queries.folder.TABLE_SCHEMAS`. Jobs write to a new folder under ``spark.checkpoint.dir`` and return
their output. Each query module's ``_sql`` counterpart provides independent DuckDB reference queries for the tests.
"""
