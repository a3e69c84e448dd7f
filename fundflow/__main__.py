"""CLI entry point for ``python -m fundflow`` and ``spark-submit``."""

from fundflow.cli import main

main()
