"""CLI entry point for ``python -m driftload`` and ``spark-submit``."""

from driftload.cli import main

if __name__ == "__main__":
    main()
