"""Run a predefined corpus report on a folder of tables and write the result to a new folder."""

import argparse
import inspect
from collections.abc import Sequence

from enrichflow.llm import queries
from enrichflow.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the report specified on the command line."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    reports = {
        name: report
        for name, report in functions
        if report.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(prog="enrichflow.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("--data", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args(argv)
    reports[args.report](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
