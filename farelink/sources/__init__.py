"""Readers for trip tables and trip CSV files."""
