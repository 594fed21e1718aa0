"""CLI entry point for ``python -m planlake`` and ``spark-submit``."""

import sys

from planlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
