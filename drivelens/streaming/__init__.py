"""Live monitoring of landed telemetry with Structured Streaming."""
