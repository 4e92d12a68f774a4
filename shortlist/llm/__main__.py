"""Run any corpus query by name: ``python -m shortlist.llm <query> --data-dir DIR [options]``."""

from shortlist.cli import main
from shortlist.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
