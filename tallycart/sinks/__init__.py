"""Output sinks for text reports, the merged ranking CSV and published Parquet tables."""
