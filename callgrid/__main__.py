"""Run one named query and write its result as Parquet.

Usage::

    python -m callgrid calls.busiest_minutes /data/tables /shared/out/busiest
    python -m callgrid listings.price_summary_by_zip /data/tables /shared/out/prices \\
        --master local[8]

The query is ``<module>.<function>`` of ``callgrid.plans``; it is called with
the session and the table folder, and its result is written to the output
folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from callgrid.session import build_session


def resolve(name: str):
    """The query function ``callgrid.plans.<module>.<function>``."""
    module_name, _, function_name = name.rpartition(".")
    if not module_name:
        raise SystemExit(f"query must be <module>.<function>, got {name!r}")
    module = importlib.import_module(f"callgrid.plans.{module_name}")
    try:
        return getattr(module, function_name)
    except AttributeError:
        raise SystemExit(f"no query {function_name!r} in callgrid.plans.{module_name}") from None


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m callgrid", description=__doc__.split("\n")[0])
    parser.add_argument("query", help="<module>.<function> of callgrid.plans")
    parser.add_argument("table_dir", help="folder holding one Parquet dataset per table")
    parser.add_argument("out_dir", help="new folder for the result")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    query = resolve(args.query)
    spark = build_session(app_name=f"callgrid {args.query}", master=args.master)
    query(spark, args.table_dir).write.mode("errorifexists").parquet(args.out_dir)


if __name__ == "__main__":
    main()
