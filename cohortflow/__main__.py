"""Entry point for ``python -m cohortflow`` and for ``spark-submit``."""

from cohortflow.cli import main

if __name__ == "__main__":
    main()
