"""Entry point for ``python -m pricelake``."""

import sys

from pricelake.cli import main

sys.exit(main())
