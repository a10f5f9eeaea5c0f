"""Sources and sinks: Parquet exports, delivered CSV files and the layered warehouse."""
