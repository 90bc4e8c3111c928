"""Entry point for ``python -m loamflow`` and ``spark-submit``."""

from loamflow.cli import main

if __name__ == "__main__":
    main()
