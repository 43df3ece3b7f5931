"""Screening, validation, ingestion and monitoring of JSON batch requests.

A request is a row with `request_id`, `received_at` and a `body` like `{"table_name": ..., "rows": [...]}`. Rows
that share a `request_id` are duplicate deliveries of the same request and are counted once.
"""
