"""Run one job from the command line and store its result as Parquet.

    python -m post_analytics JOB DATA_DIR --out PATH [--set name=value ...] [--conf key=value ...]

``JOB`` is the name of a job in :mod:`post_analytics.plans` (for example
``cell_heatmap`` or ``train_media_tree``); ``--set`` passes the job's own
parameters (``--set n=5``), ``--conf`` sets Spark options. Without ``--out``
the first rows are shown instead.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from post_analytics.plans import archive, evaluation, geo, landing, posts, sql_views, streams, training, words
from post_analytics.session import build_session

JOB_MODULES = (geo, posts, words, evaluation, archive, landing, training, streams, sql_views)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the plan modules whose first two parameters are ``spark, data_dir``."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    """Parse the command line, run one job and store or show its result."""
    parser = argparse.ArgumentParser(prog="post_analytics", description="Run a post-analytics job.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="Spark setting")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    conf = dict(item.split("=", 1) for item in args.conf)
    params = {k: _value(v) for k, v in (item.split("=", 1) for item in args.set)}
    spark = build_session(args.master, app_name=f"post-analytics {args.job}", **conf)
    result = jobs()[args.job](spark, args.data_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=80)
