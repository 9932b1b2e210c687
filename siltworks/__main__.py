"""Entry point for `python -m siltworks` and `spark-submit`."""

import sys

from siltworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
