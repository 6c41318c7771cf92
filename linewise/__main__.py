"""Entry point for ``python -m linewise``."""

from linewise.cli import main

main()
