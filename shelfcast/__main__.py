"""CLI entry point for `python -m shelfcast` or `spark-submit`."""

import sys

from shelfcast.cli import main

sys.exit(main())
