"""Batch jobs that populate, correct and clean up stored tables."""
