"""``python -m vitrine``: the command line in :mod:`vitrine.cli`."""

import sys

from vitrine.cli import main

sys.exit(main())
