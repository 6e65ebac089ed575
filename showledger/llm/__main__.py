"""The corpus jobs on the command line: `python -m showledger.llm JOB DATA_DIR`."""

from showledger.cli import main

if __name__ == "__main__":
    main(packages=["showledger.llm"])
