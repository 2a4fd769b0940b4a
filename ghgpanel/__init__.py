"""Country-by-year greenhouse-gas and socio-economic panels on Spark.

The package turns landed API responses of an indicator feed and an emissions
feed, and the raw yearly CSV files that extractions wrote, into typed,
year-partitioned panels; it joins them, publishes catalog tables and reports
on the quality and completeness of what landed. Every job is a DataFrame plan
so Catalyst and adaptive execution choose the physical strategy.

Modules:

- ``functions``: column expressions (CSV field splitting, name normalisation,
  numeral parsing, JSON shape tests, file-name years).
- ``sources``: readers for the landing tables, the raw CSV files and their
  headers, and the two feeds' JSON bodies.
- ``operators``: composable ``DataFrame -> DataFrame`` steps (cleaning,
  pivots, sums, joins, unions, checks).
- ``sinks``: year-partitioned Parquet, raw CSV, keyed upserts and catalog
  tables.
- ``plans``: end-to-end jobs and reports, each taking a session and the
  folder that holds the landing tables.
- ``streaming``: Structured Streaming versions of the ingest jobs.
"""

__version__ = "0.1.0"
