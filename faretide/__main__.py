"""CLI entry point. Run with `python -m faretide`, or pass this file to `spark-submit`."""

import sys

from faretide.cli import main

sys.exit(main())
