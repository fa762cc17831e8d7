"""CLI entry point for the corpus jobs: ``python -m fundnav.llm <job> <data_dir> [options]``."""

import sys

from fundnav.cli import main
from fundnav.jobs import discover_jobs
from fundnav.llm import jobs

sys.exit(main(jobs=discover_jobs(jobs)))
