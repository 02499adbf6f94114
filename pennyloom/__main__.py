"""Entry point for ``python -m pennyloom`` and ``spark-submit``."""

import sys

from pennyloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
