"""CLI entry point: run `python -m loadgate`, or pass this file to `spark-submit`."""

import sys

from loadgate.cli import main

if __name__ == "__main__":
    sys.exit(main())
