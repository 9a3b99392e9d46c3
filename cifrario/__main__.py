"""Entry point for `python -m cifrario` and for `spark-submit`."""

import sys

from cifrario.cli import main

sys.exit(main())
