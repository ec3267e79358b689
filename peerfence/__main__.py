"""Entry point for `python -m peerfence` and for spark-submit."""

from peerfence.cli import main

if __name__ == "__main__":
    main()
