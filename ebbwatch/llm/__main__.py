"""Command-line entry point for corpus jobs: `python -m ebbwatch.llm <job> ...`."""

from ebbwatch.cli import main
from ebbwatch.llm import jobs

if __name__ == "__main__":
    raise SystemExit(main(modules=[jobs]))
