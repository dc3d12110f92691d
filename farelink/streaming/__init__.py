"""Structured Streaming jobs over the trip feed and landing CSV files."""
