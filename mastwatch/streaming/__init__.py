"""Structured Streaming jobs: the live medallion job and its accompanying monitors."""
