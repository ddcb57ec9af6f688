"""Entry point for ``python -m flatledger`` and for spark-submit."""

from flatledger.cli import main

if __name__ == "__main__":
    main()
