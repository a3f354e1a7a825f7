"""Run a corpus job and write its result as Parquet: ``python -m orderloom.llm JOB FOLDER OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from orderloom.llm.jobs import JOBS
from orderloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs_help = "\n".join(f"{name:24} {job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        "python -m orderloom.llm",
        epilog=jobs_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument(
        "folder",
        help="holds documents.parquet, embeddings.parquet or conversations.parquet",
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
