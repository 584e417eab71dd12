"""Entry point for `python -m zonelens` and for spark-submit."""

import sys

from zonelens.cli import main

sys.exit(main())
