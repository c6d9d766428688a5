"""Prepare text, chat and vector corpora for language model training."""
