"""Command-line entry point: `python -m loadwright.llm JOB [options]`."""

import sys

from loadwright.cli import main
from loadwright.llm.jobs import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
