"""Entry point for ``python -m acreline`` and ``spark-submit``."""

from acreline.cli import main

if __name__ == "__main__":
    main()
