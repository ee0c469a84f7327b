"""Table readers and writers for Parquet exports, relational databases, CSV dumps and the lake."""
