"""CLI entry point. Run ``python -m wagelens`` or pass this file to ``spark-submit``."""

from wagelens.cli import main

main()
