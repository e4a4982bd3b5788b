"""Entry point for ``python -m carparc`` and ``spark-submit``."""

import sys

from carparc.cli import main

sys.exit(main())
