"""Entry point for ``python -m cardloom`` and for ``spark-submit``."""

import sys

from cardloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
