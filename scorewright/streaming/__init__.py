"""Structured Streaming jobs that incrementally update the tables of a store."""
