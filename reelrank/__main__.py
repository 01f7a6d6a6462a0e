"""Entry point for ``python -m reelrank`` and ``spark-submit``."""

from reelrank.cli import main

raise SystemExit(main())
