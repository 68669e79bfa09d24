"""Command line: ``spark-submit -m starhouse ...`` or ``python -m starhouse ...``.

    build   --raw DIR --root DIR [--database NAME] [--resume]
            Rebuild (or resume) the warehouse at --root from the raw tables.
    run     JOB --raw DIR [--out DIR]
            Run one job of ``starhouse.jobs`` and show its rows, or write them as
            Parquet to --out.
    list    Print the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starhouse import jobs


def _job_names() -> list[str]:
    return sorted(
        n
        for n, f in vars(jobs).items()
        if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starhouse", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build")
    b.add_argument("--raw", required=True)
    b.add_argument("--root", required=True)
    b.add_argument("--database")
    b.add_argument("--resume", action="store_true")
    r = sub.add_parser("run")
    r.add_argument("job", choices=_job_names())
    r.add_argument("--raw", required=True)
    r.add_argument("--out")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_job_names()))
        return 0

    from starhouse.plans import warehouse
    from starhouse.session import build_session

    spark = build_session()
    if args.command == "build":
        warehouse.build_warehouse(spark, args.raw, args.root, args.database, resume=args.resume).show(truncate=False)
    else:
        df = getattr(jobs, args.job)(spark, args.raw)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
