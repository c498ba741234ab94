"""Structured Streaming versions of the typing and the running aggregates.

Report deliveries arrive as Parquet files in a drop folder
(``<tables_dir>/death_reports*.parquet``). Each job keeps its progress and its
aggregation state in a checkpoint folder, so a stopped job restarts where it
left off without losing or repeating rows.
"""
