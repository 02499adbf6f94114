"""Data sources and sinks: Parquet tables, JSON landing directories, CSV archives and databases."""
