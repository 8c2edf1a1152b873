"""Readers and writers: Parquet click tables, the raw CSV feed, CSV staging."""
