"""Entry point for `python -m lapsecast` and spark-submit."""

import sys

from lapsecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
