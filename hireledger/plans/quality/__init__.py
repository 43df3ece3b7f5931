"""Data quality jobs: table profiling, cleanup and ingestion row count reconciliation."""
