"""CLI entry point for `python -m crawlrisk`."""

from crawlrisk.cli import main

main()
