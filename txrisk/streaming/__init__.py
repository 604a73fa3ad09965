"""Structured Streaming jobs. Each resumes from its checkpoint and returns its running query."""
