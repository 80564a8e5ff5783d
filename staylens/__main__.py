"""Run with `python -m staylens`, or pass this file to `spark-submit`."""

import sys

from staylens.cli import main

sys.exit(main())
