"""End-to-end jobs and reports.

Each public job takes a ``SparkSession`` and the folder holding the landing
tables (``<folder>/<table>.parquet``) and returns a DataFrame. Jobs whose
purpose is to publish data write it first (under
:func:`ghgpanel.config.output_root`) and return what they wrote, read back.
"""
