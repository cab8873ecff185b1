"""Data sources and sinks: export files, Parquet tables, the warehouse and databases."""
