"""CLI entry point for ``python -m hearthline`` and ``spark-submit``."""

from hearthline.cli import main

if __name__ == "__main__":
    main()
