"""Cleaning, diagnostics and summaries for product catalogues."""
