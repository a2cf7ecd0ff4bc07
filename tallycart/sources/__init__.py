"""Readers for typed Parquet tables, CSV exports and ranking files, plus line validation rules."""
