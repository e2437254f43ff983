"""Run a predefined corpus job on a data folder and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tallytide.llm.queries import JOBS
from tallytide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("tallytide.llm", description=__doc__)
    parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="one of: %(choices)s"
    )
    parser.add_argument("--data", required=True, help="the folder of the corpus tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.name](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
