"""CLI entry point for ``python -m turfcast`` and spark-submit."""

from turfcast.cli import main

if __name__ == "__main__":
    main()
