"""Entry point for ``python -m caretally.llm``, which runs the CLI with the corpus jobs."""

from caretally.cli import main
from caretally.llm import jobs

main(areas=[jobs])
