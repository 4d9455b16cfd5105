"""CLI entry point for ``python -m eventstate`` and ``spark-submit``."""

import sys

from eventstate.cli import main

if __name__ == "__main__":
    sys.exit(main())
