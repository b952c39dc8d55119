"""Entry point for ``python -m wardloom`` and ``spark-submit``."""

from wardloom.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
