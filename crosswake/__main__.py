"""CLI entry point. Run as ``python -m crosswake`` or as the ``spark-submit`` application file."""

import sys

from crosswake.cli import main

if __name__ == "__main__":
    sys.exit(main())
