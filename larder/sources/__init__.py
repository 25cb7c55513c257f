"""Sources and sinks: tables, text, delimited lines, reports, run records and
models."""
