"""CLI entry point: `python -m racklens.llm JOB DATA_DIR [options]`."""

from racklens.cli import main
from racklens.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
