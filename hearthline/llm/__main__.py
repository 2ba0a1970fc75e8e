"""Run a corpus query from the command line: ``python -m hearthline.llm --help``."""

from hearthline.cli import get_module_jobs, main
from hearthline.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
