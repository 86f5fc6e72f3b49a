"""Entry point for ``python -m tallyframe`` and for ``spark-submit``."""

from tallyframe.cli import main

if __name__ == "__main__":
    main()
