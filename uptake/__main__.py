"""CLI entry point for ``python -m uptake`` and ``spark-submit uptake/__main__.py``."""

import sys

from uptake.cli import main

sys.exit(main())
