"""Entry point for ``python -m fridayrank`` and ``spark-submit``."""

import sys

from fridayrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
