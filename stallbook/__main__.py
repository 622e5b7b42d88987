"""CLI entry point: ``python -m stallbook --help``."""

from stallbook.cli import main

raise SystemExit(main())
