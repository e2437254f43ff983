"""Command-line entry point: `python -m tallytide --help`."""

import sys

from tallytide.cli import main

if __name__ == "__main__":
    sys.exit(main())
