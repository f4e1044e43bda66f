"""``python -m millrace``: see :mod:`millrace.cli`."""

import sys

from millrace.cli import main

sys.exit(main())
