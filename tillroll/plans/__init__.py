"""Idempotent batch jobs that read their inputs and publish their outputs."""
