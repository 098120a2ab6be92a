"""Entry point for ``python -m tallyband`` and ``spark-submit``."""

from tallyband.cli import main

if __name__ == "__main__":
    main()
