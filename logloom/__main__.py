"""Entry point for ``python -m logloom`` and ``spark-submit``."""

from logloom.cli import main

raise SystemExit(main())
