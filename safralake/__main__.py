"""Entry point for ``python -m safralake``."""

from safralake.cli import main

main()
