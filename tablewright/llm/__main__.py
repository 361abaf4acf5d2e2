"""`python -m tablewright.llm <job> --data-dir ...`: run one corpus operator on its input table."""

from tablewright.cli import main
from tablewright.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
