"""CLI entry point for ``python -m hitloom`` and ``spark-submit``."""

from hitloom.cli import main

if __name__ == "__main__":
    main()
