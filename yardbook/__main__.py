"""CLI entry point for ``python -m yardbook`` and ``spark-submit``."""

from yardbook.cli import main

main()
