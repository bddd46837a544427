"""Run a job from the command line: `python -m chartmill --help`."""

from chartmill.cli import main

if __name__ == "__main__":
    main()
