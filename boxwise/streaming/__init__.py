"""Structured Streaming jobs: upload intake and incremental evaluation."""
