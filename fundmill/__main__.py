"""Entry point for ``python -m fundmill`` and for ``spark-submit``."""

from fundmill.cli import main

if __name__ == "__main__":
    main()
