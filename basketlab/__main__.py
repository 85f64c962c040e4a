"""CLI entry point for `python -m basketlab`."""

from basketlab.cli import main

if __name__ == "__main__":
    main()
