"""Structured Streaming jobs: the export inbox and running totals."""
