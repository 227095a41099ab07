"""Entry point for ``python -m starword`` and ``spark-submit``."""

import sys

from starword.cli import main

if __name__ == "__main__":
    sys.exit(main())
