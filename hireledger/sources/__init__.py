"""Data sources and sinks: Parquet tables, CSV drops, Avro snapshots, JSON and JDBC."""
