"""Entry point for ``python -m newsrisk``."""

import sys

from newsrisk.cli import main

sys.exit(main())
