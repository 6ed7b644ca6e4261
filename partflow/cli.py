"""Command-line entry point for the file-based jobs.

Run with ``spark-submit`` (the master and resources come from the submit
options) or ``python -m partflow``::

    python -m partflow folder-counts <input-root> <output-root> [--strict]
    python -m partflow staged-export <segment-lines> <export-requests> <staging-root> <destination>
    python -m partflow daily-export <segment-lines> <accounts> <staging-root> <destination>
    python -m partflow direct-export <segment-lines> <staging-root> <destination>
    python -m partflow file-per-key <keyed-records> <staging-root> <destination>
    python -m partflow audience-export <segment-folder> <profile-folder> <staging-root> <destination>

Table arguments are Parquet paths.  With ``--json``, ``<segment-lines>`` is a folder of
``dt=<yyyy-MM-dd>/*.json`` files with one record per line.  Each command prints one summary line.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partflow.plans import audiences, exports, folders
from partflow.session import build_session
from partflow.sources.json import read_feed_files, read_placed_feed_files


def _summary(status: DataFrame) -> dict:
    """Targets per status and lines delivered, from a status table."""
    rows = status.groupBy("status").agg(F.count(F.lit(1)).alias("targets"),
                                        F.sum("n_lines").alias("lines")).collect()
    return {r.status: {"targets": r.targets, "lines": r.lines} for r in rows}


def main(argv: Sequence[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="partflow", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("folder-counts", help="line counts per partition value of a folder tree")
    p.add_argument("input_root")
    p.add_argument("output_root")
    p.add_argument("--strict", action="store_true", help="fail on folders without a value")
    p = sub.add_parser("staged-export", help="requested customers and days to named gzip files")
    for name in ("segment_lines", "export_requests", "staging_root", "destination"):
        p.add_argument(name)
    p.add_argument("--on-error", choices=["raise", "warn"], default="raise")
    p = sub.add_parser("daily-export", help="every active customer and day to named gzip files")
    for name in ("segment_lines", "accounts", "staging_root", "destination"):
        p.add_argument(name)
    p = sub.add_parser("direct-export", help="one object per customer")
    for name in ("segment_lines", "staging_root", "destination"):
        p.add_argument(name)
    p = sub.add_parser("file-per-key", help="one text file per routing key")
    for name in ("keyed_records", "staging_root", "destination"):
        p.add_argument(name)
    p = sub.add_parser("audience-export", help="every customer's current audience, from folders of JSON files")
    for name in ("segment_folder", "profile_folder", "staging_root", "destination"):
        p.add_argument(name)
    for name in ("staged-export", "daily-export", "direct-export"):
        sub.choices[name].add_argument("--json", action="store_true", help="segment_lines is a folder of JSON files")
    args = parser.parse_args(argv)

    spark = build_session(f"partflow-{args.command}")

    def segment_lines() -> DataFrame:
        return read_feed_files(spark, args.segment_lines) if args.json else spark.read.parquet(args.segment_lines)

    if args.command == "folder-counts":
        counts = folders.run_folder_line_counts(spark, args.input_root, args.output_root,
                                                strict=args.strict)
        result = {"keys": counts.count(), "lines": counts.agg(F.sum("n")).first()[0] or 0}
    elif args.command == "staged-export":
        result = _summary(exports.run_staged_export(
            spark, segment_lines(), spark.read.parquet(args.export_requests),
            args.staging_root, args.destination, on_error=args.on_error))
    elif args.command == "daily-export":
        result = _summary(exports.run_daily_export(
            spark, segment_lines(), spark.read.parquet(args.accounts),
            args.destination, args.staging_root))
    elif args.command == "direct-export":
        result = _summary(exports.run_direct_export(
            spark, segment_lines(), args.destination, args.staging_root))
    elif args.command == "audience-export":
        result = _summary(audiences.run_audience_export(
            spark, read_placed_feed_files(spark, args.segment_folder),
            read_placed_feed_files(spark, args.profile_folder), args.staging_root, args.destination))
    else:
        status, rejected = exports.run_file_per_key(
            spark, exports.keyed_record_lines(spark.read.parquet(args.keyed_records)),
            args.destination, args.staging_root)
        result = {**_summary(status), "rejected": rejected.count()}
    print(json.dumps({"command": args.command, **result}, default=str))
    return result
