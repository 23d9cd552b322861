"""Delivery-performance analytics on Apache Spark.

The library turns raw marketplace exports (orders, reviews, buyers, order
lines, products, category translations and state outlines) into one row per
order, measures each delivery against its promised date, and reports late
rates by state and category, how review scores move with delay, and which
fulfilment phase adds the time.

Layout:

* ``sources``   - declared schemas, readers and writers for the raw tables.
* ``functions`` - column expressions (timestamp parsing, delay, rounding,
  labels).  All are built-in Spark expressions, so they stay inside
  whole-stage code generation.
* ``operators`` - reusable DataFrame transforms (deduplication, filters,
  joins, exact statistics, LOWESS).
* ``plans``     - the analyses themselves: the order master and its derived
  tables, scorecards, review, category and phase reports, profiling,
  ingestion and the dashboard marts.
* ``streaming`` - Structured Streaming versions of the running counts.
* ``jobs``      - one entry point per report, taking ``(spark, data_dir)``.
* ``refresh``   - every report in one batch run from shared stored tables.
* ``session``   - where stored tables and stream checkpoints are written.

``python -m dispatchlens --list`` lists the reports; ``python -m dispatchlens
<report> <data_dir>`` runs one.
"""

__version__ = "0.1.0"
