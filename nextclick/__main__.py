"""Entry point for ``python -m nextclick`` and for spark-submit."""

from nextclick.cli import main

if __name__ == "__main__":
    main()
