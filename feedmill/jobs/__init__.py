"""Batch jobs that load, merge, repair and publish tables."""
