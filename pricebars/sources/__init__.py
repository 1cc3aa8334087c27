"""Sources and sinks: tables, landed files, slice requests, topics, Parquet and JDBC."""
