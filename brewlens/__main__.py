"""Run one job: ``python -m brewlens <job> <root> <output> [--master local[8]]``.

The job reads the tables below ``root`` and its result is written as Parquet to
``output``, which must not exist yet. Use ``--list`` to print the job names.
"""

from __future__ import annotations

import argparse
import sys

from .jobs import JOB_NAMES, job
from .session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="brewlens", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result")
    parser.add_argument("--master", default=None, help="Spark master when run standalone")
    parser.add_argument("--list", action="store_true", help="print job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(JOB_NAMES))
        return 0
    if not (args.job and args.root and args.output):
        parser.error("job, root and output are required")
    spark = build_session(args.master) if args.master else build_session()
    job(args.job)(spark, args.root).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
