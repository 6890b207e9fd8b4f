"""Entry point for spark-submit; see ``--help`` for the commands."""

from seriesml.cli import main

if __name__ == "__main__":
    main()
