"""Entry point for ``python -m reelcast`` and spark-submit."""

from reelcast.cli import main

if __name__ == "__main__":
    main()
