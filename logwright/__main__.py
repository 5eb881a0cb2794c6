"""CLI entry point for `python -m logwright` and `spark-submit`."""

from logwright.cli import main

if __name__ == "__main__":
    main()
