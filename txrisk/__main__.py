"""CLI entry point. Run ``python -m txrisk`` or pass this file to ``spark-submit``."""

from txrisk.cli import main

if __name__ == "__main__":
    main()
