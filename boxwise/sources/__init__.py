"""Readers that turn file-shaped tables into typed DataFrames."""
