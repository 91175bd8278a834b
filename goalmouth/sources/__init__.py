"""Data sources and sinks: Parquet tables, the warehouse, CSV files and JDBC databases."""
