"""Entry point for ``python -m creditloom``."""

from creditloom.cli import main

if __name__ == "__main__":
    main()
