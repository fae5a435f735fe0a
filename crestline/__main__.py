"""CLI entry point for ``python -m crestline`` and ``spark-submit``."""

from crestline.cli import main

if __name__ == "__main__":
    main()
