"""CLI entry point. Run `python -m starmill` or pass this file to spark-submit."""

from starmill.cli import main

if __name__ == "__main__":
    main()
