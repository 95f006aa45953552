"""CLI entry point. Run ``python -m millwright`` or pass this file to ``spark-submit``."""

import sys

from millwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
