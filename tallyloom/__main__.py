"""CLI entry point. Run ``python -m tallyloom JOB ...`` or pass this file to ``spark-submit``."""

from tallyloom.cli import main

if __name__ == "__main__":
    main()
