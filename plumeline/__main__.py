"""Entry point for `python -m plumeline` and `spark-submit`."""

from plumeline.cli import main

if __name__ == "__main__":
    main()
