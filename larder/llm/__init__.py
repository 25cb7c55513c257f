"""Training-corpus operators: search, quality, near duplicates, chat windows,
benchmark leaks, token counts, toxicity, secrets, source mixing, line
deduplication, similar word sets, set phrases and conversation repair.

Each module holds one operator with a general interface and one job of
``(spark, tables_dir)`` that applies it to a whole table.  Operators accept
nulls, empty texts, repeated rows, empty tables and extra columns; each
docstring says what such rows give.
"""
