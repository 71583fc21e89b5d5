"""Run one job from the command line.

    spark-submit --py-files opsight.zip opsight/__main__.py JOB DATA_DIR [OUTPUT_DIR]
    python -m opsight slow_request_report /data/ops /data/out/report

Whole jobs write their tables into OUTPUT_DIR (a fresh folder below the work
root when omitted); other steps print a sample of their result.
"""

from __future__ import annotations

import argparse
import inspect

from opsight.plans import cache_advisor, ingest, latency, link_monitor, rule_assignment
from opsight.session import build_session
from opsight.streaming import links as stream_links
from opsight.streaming import requests as stream_requests

MODULES = [cache_advisor, rule_assignment, link_monitor, latency, ingest, stream_links, stream_requests]


def jobs() -> dict:
    """Every plan function taking (spark, data_dir), by name."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="opsight", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = build_session(f"opsight-{args.job}")
    fn = available[args.job]
    kwargs = {}
    if args.output_dir and "output_dir" in inspect.signature(fn).parameters:
        kwargs["output_dir"] = args.output_dir
    result = fn(spark, args.data_dir, **kwargs)
    result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
