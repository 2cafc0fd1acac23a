"""Sources and sinks: Parquet table folders and relational (JDBC) sources."""
