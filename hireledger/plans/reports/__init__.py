"""Hiring reports. Hires are aggregated by id before dimension names are joined, so joins only process aggregates."""
