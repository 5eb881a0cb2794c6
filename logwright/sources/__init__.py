"""Sources and sinks: text files, Parquet tables, message topics and the shared scratch directory."""
