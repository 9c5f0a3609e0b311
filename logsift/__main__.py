"""Command line: ``python -m logsift list`` or ``python -m logsift run JOB ROOT [--out PATH] [--show N]``."""

from __future__ import annotations

import argparse
import inspect

from logsift.plans.catalog import jobs
from logsift.session import build_session


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="logsift")
    sub = p.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    args = p.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    spark = build_session(args.master)
    fn = registry[args.job]
    kwargs = {"out": args.out} if args.out and "out" in inspect.signature(fn).parameters else {}
    fn(spark, args.root, **kwargs).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
