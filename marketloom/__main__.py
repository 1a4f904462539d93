"""Entry point for ``python -m marketloom`` and ``spark-submit``."""

from marketloom.cli import main

main()
