"""Incremental loads of arriving export files with Structured Streaming."""
