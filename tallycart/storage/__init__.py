"""Storage for results: output directories, shared scratch space and incrementally updated Parquet tables."""
