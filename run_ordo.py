"""Start an ordo job with spark-submit; takes the arguments of ``python -m ordo``."""

import sys

from ordo.__main__ import main

if __name__ == "__main__":
    sys.exit(main())
