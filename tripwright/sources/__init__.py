"""Readers: CSV text, Parquet files, monthly file sets, URLs and catalog tables."""
