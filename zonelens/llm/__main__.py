"""Command-line entry point for the corpus jobs: `python -m zonelens.llm --help`."""

import sys

from zonelens.cli import main
from zonelens.jobs import discover_jobs
from zonelens.llm import datasets, reports

sys.exit(main(jobs=discover_jobs(datasets, reports)))
