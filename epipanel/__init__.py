"""Spark analytics over daily, per-location public-health reports.

The package turns two report tables, one of cases and deaths and one of vaccine
doses and location indicators, into typed tables and the analyses built on
them: infection and fatality rates, regional and global totals, cumulative dose
coverage, time between outbreak milestones, and comparisons of countries by
density, policy stringency and cardiovascular risk.

Every analysis is a lazy DataFrame function made of Spark's built-in
expressions, so Catalyst prunes columns, pushes filters into the Parquet scans
and plans the joins and shuffles.

Subpackages:

* ``functions``: column expressions (text-count parsing, scopes, ratios).
* ``sources``: reading the report tables, typed ingest, staging, views, export.
* ``operators``: reusable table operations (the location-day panel, running
  totals, first-event dates, ranks and fits).
* ``plans``: the analyses, each as ``name(spark, tables_dir) -> DataFrame``.
* ``streaming``: the same typing and aggregates kept current over arriving files.
"""

__version__ = "0.1.0"
