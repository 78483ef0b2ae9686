"""Readers and writers for Parquet releases, XLSX workbooks, exports and incrementally updated tables."""
