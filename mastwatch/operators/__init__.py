"""Reusable DataFrame transformations. Per-event transformations support both batch and streaming."""
