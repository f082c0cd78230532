"""CLI entry point for `python -m ledgerflow` and `spark-submit`."""

from ledgerflow.cli import main

if __name__ == "__main__":
    main()
