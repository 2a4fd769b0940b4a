"""Writers: year-partitioned Parquet, raw CSV, keyed upserts, catalog tables."""
