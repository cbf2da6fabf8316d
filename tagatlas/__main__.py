"""Entry point for ``python -m tagatlas`` and for spark-submit."""

import sys

from tagatlas.cli import main

if __name__ == "__main__":
    sys.exit(main())
