"""Structured Streaming jobs. Each resumes from its checkpoint and writes every result exactly once."""
