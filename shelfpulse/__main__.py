"""Entry point for ``python -m shelfpulse`` and for ``spark-submit``."""

from shelfpulse.cli import main

if __name__ == "__main__":
    main()
