"""Batch jobs: entry points that take paths, chain the operators and write their results."""
