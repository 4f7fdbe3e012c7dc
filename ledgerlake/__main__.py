"""Entry point for ``python -m ledgerlake`` and ``spark-submit``."""

from ledgerlake.cli import main

main()
