"""Data sources: buckets of raw files, topics, hourly CSV files and Parquet datasets."""
