"""Command line: list the jobs, or run one and show or write its result.

    python -m spokes list
    python -m spokes run top_countries /data/sales k=5
    python -m spokes run person_scd2_load /data/sales --out /data/out/person_dim
"""

from __future__ import annotations

import argparse
import ast
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable

import spokes.plans


def jobs() -> dict[str, Callable]:
    """Every public plan function taking (spark, data_dir, ...), by name."""
    found = {}
    for info in pkgutil.iter_modules(spokes.plans.__path__):
        if info.name.startswith("_"):
            continue
        module = importlib.import_module(f"spokes.plans.{info.name}")
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame",):
                found[name] = fn
    return dict(sorted(found.items()))


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spokes")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs and their parameters")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("params", nargs="*", help="key=value parameters")
    run.add_argument("--out", help="write the result as Parquet here instead of showing it")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            params = list(inspect.signature(fn).parameters.values())[2:]
            summary = ((inspect.getdoc(fn) or "").splitlines() or [""])[0]
            print(f"{name}({', '.join(str(p) for p in params)}): {summary}")
        return 0

    if args.name not in registry:
        print(f"unknown job {args.name}; see 'python -m spokes list'", file=sys.stderr)
        return 2
    from spokes.session import build_session

    spark = build_session(f"spokes-{args.name}", args.master)
    kwargs = dict(p.split("=", 1) for p in args.params)
    df = registry[args.name](spark, args.data_dir, **{k: _value(v) for k, v in kwargs.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
