"""Structured Streaming versions of the jobs, reading Parquet files from landing directories."""
