"""Entry point for ``python -m courtside`` and for ``spark-submit``."""

from courtside.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
