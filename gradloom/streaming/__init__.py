"""Structured Streaming jobs that incrementally update models, tables and logs as data arrives."""
