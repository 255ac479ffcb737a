"""Entry point for ``python -m releasewake`` and ``spark-submit``."""

from releasewake.cli import main

if __name__ == "__main__":
    main()
