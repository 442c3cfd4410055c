"""Entry point for ``spark-submit`` and ``python -m tillwater``."""

import sys

from tillwater.cli import main

if __name__ == "__main__":
    sys.exit(main())
