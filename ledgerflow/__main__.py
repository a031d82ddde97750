"""CLI entry point for ``python -m ledgerflow``."""

import sys

from ledgerflow.cli import main

sys.exit(main())
