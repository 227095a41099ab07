"""Sources and sinks: text files, Parquet tables, reports and incrementally updated tables."""
