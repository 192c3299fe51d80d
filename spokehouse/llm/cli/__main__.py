"""CLI entry point for ``python -m spokehouse.llm.cli`` or ``spark-submit``."""

from spokehouse.llm.cli.commands import main

if __name__ == "__main__":
    main()
