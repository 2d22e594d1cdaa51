"""Telemetry sources: stored tables, the message bus and legacy text archives."""
