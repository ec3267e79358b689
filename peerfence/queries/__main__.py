"""Entry point for `python -m peerfence.queries`."""

from peerfence.queries.catalogue import main

if __name__ == "__main__":
    main()
