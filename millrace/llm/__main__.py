"""Run one job over a folder of input tables, and write its result to a new Parquet folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from millrace.llm import jobs
from millrace.session import build_session, scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m millrace.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs.ALL:
        command = commands.add_parser(job.__name__, help=job.__doc__.splitlines()[0])
        command.add_argument(
            "data_dir", help="the folder with documents, pages and benchmark"
        )
        command.add_argument("output", help="the new folder for the result")
        command.set_defaults(job=job)
    commands.choices["archive_pages"].add_argument(
        "--archive-dir", help="the folder for the archives"
    )
    commands.choices["pack_documents"].add_argument(
        "--tokenizer-file", help="a JSON file of a tokenizer"
    )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    spark = build_session()
    with scratch_scope(spark):
        job(spark, **options).write.parquet(output)


if __name__ == "__main__":
    main()
