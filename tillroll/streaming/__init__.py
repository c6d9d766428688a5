"""Structured Streaming jobs that incrementally update reports and catalogues."""
