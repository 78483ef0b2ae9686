"""Structured Streaming jobs that incrementally update tables as workbooks and filings arrive."""
