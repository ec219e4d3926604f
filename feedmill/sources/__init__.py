"""Data sources and sinks: tables, topics, staged CSV files and scratch space."""
