"""Entry point for ``python -m cinetally`` and for ``spark-submit``."""

from cinetally.cli import main

raise SystemExit(main())
