"""Command-line entry: convert a Parquet input into a sharded index and report its shards.

    python -m shardex.plans.cli APP_NAME INPUT CORE INFER LOCAL OUTPUT [LIMIT]
        [--field-specs PATH] [--key COLUMN] [--shards N]

``INFER`` false builds against the declared schema named ``CORE`` in the field table (by
default ``field_specs.parquet`` beside the input); true infers one field per column.  A
``LIMIT`` above 0 keeps that many input rows before deduplication.  The shard manifest of the
written index is printed and returned.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession

from shardex.operators.conform import declared_schema
from shardex.plans import jobs as J
from shardex.session import work_path
from shardex.sources.index_store import shard_manifest
from shardex.sources.parquet import scan_parquet

USAGE = "usage: APP_NAME INPUT CORE INFER(true|false) LOCAL(true|false) OUTPUT [LIMIT]"


class UsageError(ValueError):
    pass


def _flag(text: str, name: str) -> bool:
    t = text.strip().lower()
    if t not in ("true", "false"):
        raise UsageError(f"{name} must be true or false\n{USAGE}")
    return t == "true"


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="shardex-convert", usage=USAGE, add_help=True, exit_on_error=False)
    for name in ("app_name", "input", "core", "infer", "local", "output"):
        p.add_argument(name)
    p.add_argument("limit", nargs="?", default="-1")
    p.add_argument("--field-specs", dest="field_specs", default=None)
    p.add_argument("--key", default=None)
    p.add_argument("--shards", type=int, default=J.DEFAULT_SHARDS)
    p.add_argument("--order-by", dest="order_by", default="batch_seq")
    try:
        args, extra = p.parse_known_args(argv)
    except (argparse.ArgumentError, SystemExit) as exc:
        raise UsageError(USAGE) from exc
    if extra:
        raise UsageError(f"unexpected arguments {extra}\n{USAGE}")
    args.infer = _flag(args.infer, "INFER")
    args.local = _flag(args.local, "LOCAL")
    try:
        args.limit = int(args.limit)
    except ValueError as exc:
        raise UsageError(f"LIMIT must be an integer\n{USAGE}") from exc
    return args


def convert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the build the arguments select; return the manifest of the written index."""
    df = scan_parquet(spark, args.input)
    if args.infer:
        key_col = args.key or next((c for c in df.columns if c == "id" or c.endswith("_id")), None)
        t = J.build_inferred(df, args.output, key_col, 1, args.shards, args.limit)
    else:
        specs_path = args.field_specs or os.path.join(os.path.dirname(args.input.rstrip("/")), "field_specs.parquet")
        specs = declared_schema(scan_parquet(spark, specs_path), args.core)
        if not specs:
            raise UsageError(f"no declared schema named {args.core!r} in {specs_path}")
        t = J.build_declared(df, specs, args.output, args.order_by, args.limit, args.shards)
    return shard_manifest(t.docs, t.key)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    args = parse_args(list(sys.argv[1:] if argv is None else argv))
    if spark is None:
        builder = SparkSession.builder.appName(args.app_name)
        if args.local:
            builder = builder.master("local[*]")
        spark = builder.getOrCreate()
    return convert(spark, args)


def convert_entry_query(spark: SparkSession, folder: str) -> DataFrame:
    """The command line run on the raw records with the declared ``raw`` schema."""
    out = work_path(spark, "converted-index")
    return main(["convert", f"{folder.rstrip('/')}/stat_records.parquet", "raw", "false", "true", out], spark)


if __name__ == "__main__":
    try:
        main().orderBy("shard").show(200, truncate=False)
    except UsageError as e:
        print(e, file=sys.stderr)
        sys.exit(2)
