"""Order sources and sinks: topics, order files and Parquet extracts."""
