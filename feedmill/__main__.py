"""Entry point for `python -m feedmill` and spark-submit."""

from feedmill.cli import main

if __name__ == "__main__":
    main()
