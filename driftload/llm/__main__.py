"""Run a corpus job over a folder of tables, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from driftload.llm import jobs
from driftload.session import get_session
from driftload.sources.scratch import workspace


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line, then clean up its staged data."""
    parser = ArgumentParser(prog="python -m driftload.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if not name.startswith("_") and "data_dir" in inspect.signature(job).parameters:
            summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
            job_parser = subparsers.add_parser(name, help=summary, description=summary)
            job_parser.add_argument(
                "--data-dir", required=True, help="the folder of the input tables"
            )
            job_parser.add_argument(
                "--result", required=True, help="a new folder for the result"
            )
            job_parser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = get_session()
    with workspace(spark):
        options.job(spark, options.data_dir).write.parquet(options.result)


if __name__ == "__main__":
    main()
