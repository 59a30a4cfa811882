"""Command-line interface for corpus jobs: ``python -m tillstar.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillstar.llm.jobs import JOBS
from tillstar.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected job."""
    jobs_help = "\n".join(f"  {name}: {job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        prog="tillstar.llm",
        description="Prepare a text corpus for training.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir", help="the folder with the job's input tables")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    parser.add_argument(
        "--master", help="the Spark master, where spark-submit doesn't give one"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
