"""CLI entry point for ``python -m fleetsignals`` and ``spark-submit``."""

from fleetsignals.cli import main

if __name__ == "__main__":
    main()
