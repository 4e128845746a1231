"""Entry point for ``python -m twinrank`` and ``spark-submit``."""

from twinrank.cli import main

if __name__ == "__main__":
    main()
