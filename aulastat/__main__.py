"""Entry point for `python -m aulastat` and for spark-submit."""

from aulastat.cli import main

if __name__ == "__main__":
    main()
