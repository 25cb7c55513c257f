"""Composable DataFrame operators.  Each takes and returns DataFrames (or a
fitted model) and never creates or stops the session."""
