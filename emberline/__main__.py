"""CLI entry point for ``python -m emberline`` and ``spark-submit``."""

from emberline.cli import main

main()
