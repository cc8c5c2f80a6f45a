"""Run a job from the command line. Its keyword-only arguments are exposed as CLI options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from quoteloom.plans.catalog import Job, all_jobs
from quoteloom.spark_session import get_session


def _add_job_subcommand(subparsers, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet table"
    )
    for param in inspect.signature(job).parameters.values():
        if param.kind is param.KEYWORD_ONLY:
            parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=next(
                    (t for t in (int, float) if t.__name__ in param.annotation), str
                ),
                nargs="+" if param.annotation.startswith("Sequence") else None,
                default=param.default,
                help="default: %(default)s",
            )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Job] | None = None,
    module: str = __package__,
) -> None:
    jobs = jobs or all_jobs()
    parser = argparse.ArgumentParser(prog=f"python -m {module}", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        _add_job_subcommand(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    name = options.pop("job")
    output_path = options.pop("save")

    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = jobs[name](get_session(f"quoteloom {name}"), **options)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.error(str(error))
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)
