"""Entry point for ``python -m shortfinal`` and ``spark-submit``."""

from shortfinal.cli import main

main()
