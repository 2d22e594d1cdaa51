"""CLI entry point: run ``python -m mastwatch``, or pass this file to ``spark-submit``."""

from mastwatch.cli import main

if __name__ == "__main__":
    main()
