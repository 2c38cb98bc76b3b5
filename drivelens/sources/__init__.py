"""Readers for the record table and for landed telemetry CSV files."""
