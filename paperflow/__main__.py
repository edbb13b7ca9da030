"""Run one query over a folder of landed tables and write its result as Parquet.

    python -m paperflow plans.entry_fields.enrich_entries /data/landing /data/out/papers

The query is named by its module path below ``paperflow`` and function name; it is
called with the session and the landing folder, and its result is written to the
output folder (replacing it).  ``--master`` picks the Spark master when the launcher
does not.
"""

from __future__ import annotations

import argparse
import importlib

from paperflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paperflow")
    parser.add_argument("query", help="module path and function, e.g. plans.messages.window_counts")
    parser.add_argument("folder", help="folder holding the landed <table>.parquet files")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    module_name, _, function_name = args.query.rpartition(".")
    query = getattr(importlib.import_module(f"paperflow.{module_name}"), function_name)
    spark = build_session(args.master)
    query(spark, args.folder).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
