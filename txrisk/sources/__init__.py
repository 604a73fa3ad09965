"""Readers and writers for tables, topics, saved models and the model registry."""
