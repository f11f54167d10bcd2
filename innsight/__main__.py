"""``python -m innsight``: run one of the jobs; see :mod:`innsight.cli`."""

from innsight.cli import main

raise SystemExit(main())
