"""Sources and sinks: Parquet and catalog tables, CSV folders and shared scratch storage."""
