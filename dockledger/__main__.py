"""Entry point for ``python -m dockledger`` and spark-submit."""

import sys

from dockledger.cli import main

sys.exit(main())
