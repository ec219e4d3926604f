"""Structured Streaming jobs. Each resumes from its checkpoint and writes every row exactly once."""
