"""Entry point for ``python -m salesvane``."""

from salesvane.cli import main

if __name__ == "__main__":
    main()
