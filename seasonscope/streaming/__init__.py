"""Structured Streaming loads of landed page files."""
