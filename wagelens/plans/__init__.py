"""Batch jobs: each combines operators, writes its results under a given output path and reads them back."""
