"""Run one job from the command line.

    python -m stratus --list
    python -m stratus JOB TABLES_FOLDER [--show N] [--out PATH] [--master URL]

    python -m stratus refresh LANDING_FOLDER --lake FOLDER [--master URL]

``--out`` writes the result as Parquet; otherwise the first rows are shown.
``refresh`` loads the new files of a landing folder into a lasting lake and
merges them; run again with nothing new, it writes nothing.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["dashboard", "bronze", "climate", "landing", "requests", "streams", "history"]


def jobs() -> dict:
    """Every job of ``stratus.plans``: public functions taking ``(spark, tables, ...)``."""
    found = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"stratus.plans.{name}")
        for fn_name, fn in vars(module).items():
            if fn_name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required_rest = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "tables"] and not required_rest:
                found[fn_name] = fn
    return found


def refresh(landing: str, root: str, master: str | None = None) -> None:
    """One refresh of the lake under ``root`` at the present time."""
    import datetime as dt

    from stratus.session import build_session
    from stratus.sources.tables import Lake
    from stratus.streaming.pipeline import refresh_all

    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    refresh_all(Lake.create(build_session(master), root), landing, now, now)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="stratus", description="Run a weather job over a tables folder.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--lake", help="folder of the lasting lake that refresh works on")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master URL (default: the environment's)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return
    if args.job == "refresh" and args.tables and args.lake:
        return refresh(args.tables, args.lake, args.master)
    if args.job not in available or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    from stratus.session import build_session

    spark = build_session(args.master)
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
