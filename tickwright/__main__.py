"""The entry point for ``python -m tickwright`` and ``spark-submit``."""

from tickwright.cli import main

if __name__ == "__main__":
    main()
