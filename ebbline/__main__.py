"""CLI entry point for ``python -m ebbline``."""

import sys

from ebbline.cli import main

sys.exit(main())
