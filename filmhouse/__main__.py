"""CLI entry point for ``python -m filmhouse`` and ``spark-submit``."""

import sys

from filmhouse.cli import main

sys.exit(main())
