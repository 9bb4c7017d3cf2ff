"""``python -m shelfrank``: run one job; see :mod:`shelfrank.cli`."""

import sys

from shelfrank.cli import main

sys.exit(main())
