"""CLI entry point for ``python -m quadlake`` and spark-submit."""

from quadlake.cli import main

if __name__ == "__main__":
    main()
