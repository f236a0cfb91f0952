"""CLI entry point for ``python -m enrichflow``."""

from enrichflow.cli import main

if __name__ == "__main__":
    main()
