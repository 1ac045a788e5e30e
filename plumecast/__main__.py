"""Entry point for ``python -m plumecast``."""

import sys

from plumecast.cli import main

sys.exit(main())
