"""Run a job with ``python -m tickbars <command>``, or pass this file to ``spark-submit``."""

from tickbars.cli import main

if __name__ == "__main__":
    main()
