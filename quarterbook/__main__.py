"""CLI entry point: ``python -m quarterbook --help``."""

from quarterbook.cli import main

raise SystemExit(main())
