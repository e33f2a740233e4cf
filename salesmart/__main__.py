"""Entry point for `python -m salesmart` and `spark-submit`."""

import sys

from salesmart.cli import main

sys.exit(main())
