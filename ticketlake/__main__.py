"""CLI entry point for `python -m ticketlake` and `spark-submit`."""

import sys

from ticketlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
