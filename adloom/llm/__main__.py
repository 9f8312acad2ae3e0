"""Command-line entry point for corpus jobs: ``python -m adloom.llm JOB INPUT_DIR [options]``."""

from adloom.cli import main
from adloom.llm import jobs
from adloom.plans import collect_jobs

if __name__ == "__main__":
    main(jobs=collect_jobs(jobs))
