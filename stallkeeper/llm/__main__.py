"""Compute one corpus report and write it as Parquet: `python -m stallkeeper.llm NAME SOURCE OUTPUT`."""

import argparse

from stallkeeper.llm.queries import REPORTS
from stallkeeper.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="stallkeeper.llm", description="Compute a report on a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for report in REPORTS:
        report_parser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        report_parser.add_argument(
            "source",
            help="the folder with the corpus tables, such as documents.parquet",
        )
        report_parser.add_argument("output", help="a new folder for the result")
        report_parser.set_defaults(report=report)
    arguments = parser.parse_args()
    arguments.report(build_session(), arguments.source).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
