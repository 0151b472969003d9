"""Run one corpus job: ``python -m martwright.llm --help``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from martwright.llm.jobs import JOBS
from martwright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job on a corpus folder and write its result as Parquet."""
    parser = ArgumentParser(
        "martwright.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "folder", help="holds documents, labels and pages as Parquet"
        )
        subparser.add_argument("output", help="a new folder")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
