"""Command-line entry point for the corpus jobs: ``python -m shortfinal.llm``."""

from shortfinal.llm.jobs import main

main()
