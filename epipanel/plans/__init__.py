"""The analyses. Each module holds DataFrame-level functions, the jobs built on
them (``name(spark, tables_dir) -> DataFrame``), and reference SQL constants
that restate each job for DuckDB."""
