"""Entry point for ``python -m heatledger`` and for spark-submit."""

import sys

from heatledger.cli import main

sys.exit(main())
