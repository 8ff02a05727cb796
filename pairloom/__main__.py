"""Run the CLI with ``python -m pairloom``."""

from pairloom.cli import main

main()
