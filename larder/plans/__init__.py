"""Whole jobs over a folder of Parquet tables.

Every public job here takes ``(spark, tables_dir)`` and returns a DataFrame;
``tables_dir`` holds ``<name>.parquet`` for each table read.  Jobs that write
outputs (models, reports, run records, streaming sinks) put them in a new
folder under the session's checkpoint folder (see ``larder.workspace``); the
lower-level functions they call take explicit paths.
"""
