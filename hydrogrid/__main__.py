"""Run a job from the command line: ``python -m hydrogrid <job> ...``."""

import sys

from hydrogrid.cli import main

sys.exit(main())
