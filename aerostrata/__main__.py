"""CLI entry point. Run ``python -m aerostrata`` or pass this file to spark-submit."""

from aerostrata.cli import main

if __name__ == "__main__":
    main()
