"""Sources and sinks: JDBC and Parquet sources, the raw layer, catalog tables."""
