"""Run one job from the command line, e.g. under spark-submit.

    spark-submit -m creditmesh network.application_network_features /data/tables --out /data/out
    python -m creditmesh graph.risk_segments /data/tables --param as_of=2026-07-01

Jobs that publish tables write them under ``--out``; for the other jobs the result is
written as Parquet to ``<out>/<job name>``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging

from creditmesh.session import build_session

MODULES = ["entities", "network", "vendor", "reports", "graph", "portfolio", "training", "quality"]


def resolve(name: str):
    module, _, job = name.rpartition(".")
    if module not in MODULES:
        raise SystemExit(f"unknown job module {module!r}; expected one of {MODULES}")
    fn = getattr(importlib.import_module(f"creditmesh.plans.{module}"), job, None)
    if fn is None or job.startswith("_") or not callable(fn):
        raise SystemExit(f"unknown job {name!r}")
    return fn


def typed(value: str, default: object) -> object:
    """A parameter's text as the type of its default value."""
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    return type(default)(value) if isinstance(default, int | float) else value


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m creditmesh")
    parser.add_argument("job", help="module.job, for example network.application_network_features")
    parser.add_argument("root", help="folder holding the <table>.parquet inputs")
    parser.add_argument("--out", help="output folder (default: the session's warehouse directory)")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    params = dict(p.split("=", 1) for p in args.param)
    job = resolve(args.job)
    spark = build_session(f"creditmesh {args.job}")
    accepted = inspect.signature(job).parameters
    kwargs = {k: typed(v, accepted[k].default) if k in accepted else v for k, v in params.items()}
    publishes = "out" in accepted
    if args.out and publishes:
        kwargs["out"] = args.out
    result = job(spark, args.root, **kwargs)
    if args.out and not publishes:
        result.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/{args.job.rpartition('.')[2]}")
    logging.getLogger("creditmesh").info("%s: %d rows", args.job, result.count())


if __name__ == "__main__":
    main()
