"""Entry point for `python -m tablewright`; can also be passed to `spark-submit`."""

from tablewright.cli.main import main

if __name__ == "__main__":
    raise SystemExit(main())
