"""Preparation of text corpora for language models: scoring, filtering, deduplication, mixing and encoding."""
