"""Entry point for ``python -m caretally`` and for ``spark-submit``."""

from caretally.cli import main

main()
