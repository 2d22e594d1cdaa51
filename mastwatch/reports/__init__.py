"""Batch reports. Unless noted otherwise, each takes valid, enriched events and does not deduplicate."""
