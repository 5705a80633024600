"""CLI entry point for ``python -m lotbook`` and ``spark-submit``."""

import sys

from lotbook.cli import main

sys.exit(main())
