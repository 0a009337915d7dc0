"""Command-line entry point for the corpus operators: ``python -m scorewright.llm JOB DATA``."""

from scorewright.cli import main
from scorewright.llm.queries import JOBS

main(jobs={job.__name__: job for job in JOBS})
