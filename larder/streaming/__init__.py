"""Structured Streaming jobs.

Every job reads an append-only file source (a landing folder of Parquet
files, or a table file), records its progress in a checkpoint folder, and
writes each micro-batch idempotently: a batch's rows go to
``<table>/batch_id=<n>`` with overwrite, so a batch replayed after a restart
replaces its own earlier attempt instead of adding to it.  Together with the
offset log this gives exactly-once results across restarts.
"""
