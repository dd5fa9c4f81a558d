"""CLI entry point, run with ``python -m shelfrank`` or as the ``spark-submit`` application file."""

from shelfrank.cli import main

if __name__ == "__main__":
    main()
