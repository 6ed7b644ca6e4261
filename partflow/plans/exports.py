"""Per-customer export: staged, sorted, compressed files under exact names.

An export has two phases:

1. **Stage.**  The lines are made once and saved, then range-partitioned and sorted by (key, line), so a
   large key is shared by several tasks.  Each task writes its keys' lines as files of one run-private
   folder (``partflow.sinks.files.write_files_by_key``).  The destination is never written by this phase.
2. **Publish.**  The files are matched to their target names, checked for clashes and
   copied byte for byte in parallel (see ``partflow.sinks.files.publish_files``).

Status tables are written once and read back, so reports never re-run a copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partflow.functions.lines import export_target, segment_line
from partflow.functions.paths import decode_file_uri, dt_of_path
from partflow.session import new_run_dir
from partflow.sinks.files import publish_files, raise_if_failed, read_files_by_name, read_pieces, write_files_by_key, write_partitioned_text
from partflow.sources.files import has_subfolder, list_staged_files
from partflow.sources.json import parse_segment_lines
from partflow.tables import read_table


#: Text that one staging task writes, before compression.
TASK_BYTES = 256 << 20


def unsafe_key(key: Column) -> Column:
    """True for a key that must not become a file name: NULL, empty, ``.``,
    ``..`` or containing ``/``."""
    return (key.isNull() | key.isin("", ".", "..") | key.contains("/"))


def file_key(customer_id: Column) -> Column:
    """The customer id as it stands in file names.  Ids that cannot name a file, or that readers
    would skip (a leading ``_`` or ``.``), become ``%`` and the hex digits of their UTF-8 bytes."""
    coded = unsafe_key(customer_id) | customer_id.rlike("^[%_.]")
    return F.when(coded, F.concat(F.lit("%"), F.hex(F.encode(customer_id, "UTF-8")))).otherwise(customer_id)


def customer_of_file_key(key: Column) -> Column:
    """The customer id that ``file_key`` gave this name to."""
    return F.when(key.startswith("%"), F.decode(F.unhex(F.substring(key, 2, 1 << 30)), "UTF-8")).otherwise(key)


# --- building blocks ---------------------------------------------------------------

def exportable_lines(lines: DataFrame) -> DataFrame:
    """Export lines of a segment line table: objects with a customer and a
    segment list, as ``customer_id, dt, data``."""
    objects = parse_segment_lines(lines).where(
        F.col("is_object") & F.col("customer_id").isNotNull() & F.col("segments").isNotNull())
    return objects.select("customer_id", "dt", segment_line("user_id", "segments").alias("data"))


def lines_of_days(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Lines whose path's ``dt=`` folder is one of ``days`` (column
    ``export_date``).  The day comes from the path, so lines of other days
    are dropped before any JSON is parsed."""
    wanted = days.select(F.col("export_date").alias("_day")).distinct()
    return (lines.withColumn("_day", dt_of_path("path"))
            .join(wanted, on="_day", how="left_semi").drop("_day"))


def request_targets(requests: DataFrame) -> DataFrame:
    """Distinct targets of export requests with a customer:
    ``target, customer_id, export_date``."""
    return (requests.where(F.col("customer_id").isNotNull())
            .select(export_target("prefix", "export_date", "stamp", "customer_id").alias("target"),
                    "customer_id", "export_date")
            .distinct())


def in_order(rows: DataFrame, keys: list[str], tasks: int) -> DataFrame:
    """``keys..., data`` with every partition a sorted slice of the order by (keys, line).

    Slices are sampled to be of similar size: a key holding a large share of the rows is spread over many
    tasks, small keys share one.  Partitions in number order hold a key's lines in order."""
    return (rows.select(*keys, "data").repartitionByRange(tasks, *keys, "data")
            .sortWithinPartitions(*keys, "data"))


def save_counted(rows: DataFrame, keys: list[str], run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Save ``rows`` in ``run_dir`` and return them in order (see :func:`in_order`), with ``keys..., n_lines``.

    So the input is parsed once however often its lines are read after that: to count them, to sample
    the ranges and to write them.  Their size sets the number of tasks."""
    spark = rows.sparkSession
    rows.select(*keys, "data").write.parquet(f"{run_dir}/lines")
    lines = spark.read.schema(rows.select(*keys, "data").schema).parquet(f"{run_dir}/lines")
    (lines.groupBy(*keys).agg(F.count("*").alias("n_lines"), F.sum(F.octet_length("data") + 1).alias("n_bytes"))
     .write.parquet(f"{run_dir}/counts"))
    counts = spark.read.parquet(f"{run_dir}/counts")
    n_bytes = counts.agg(F.sum("n_bytes")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-n_bytes // TASK_BYTES))
    return in_order(lines, keys, tasks), counts.select(*keys, "n_lines")


def stage_and_publish(spark: SparkSession, rows: DataFrame, keys: list[str], dest_root: str,
                      run_dir: str, names: DataFrame | None = None, target: Column | None = None,
                      compression: str | None = "gzip", on_error: str = "raise",
                      keep_staging: bool = False) -> DataFrame:
    """Stage ``rows`` (``keys..., data``; string keys) and publish one file per
    key.

    Target names come either from ``names`` (``keys..., target``; keys
    without lines are reported ``missing``) or from ``target``, an expression
    over the keys.  Two keys with one target raise.  Returns one row per target: ``target``, the keys,
    ``n_lines``, ``status`` (``ok``, ``missing``, ``failed``) and ``pieces`` (see ``read_pieces``), also left in
    ``<run_dir>/status``; with ``on_error='raise'`` a failed copy raises after
    that.  Without failures the staged copy, which this run created, is then
    removed unless ``keep_staging``.
    """
    ordered, counts = save_counted(rows, keys, run_dir)
    if names is None:
        names = counts.select(*keys).withColumn("target", target)
    clashes = names.distinct().groupBy("target").count().where("count > 1").limit(5).collect()
    if clashes:
        raise ValueError(f"several keys compete for one target: {', '.join(r.target for r in clashes)}")
    parts = write_files_by_key(ordered, keys, f"{run_dir}/stage", f"{run_dir}/parts", compression)
    manifest = parts.join(names, on=keys).select("source", "target", "part")
    published = publish_files(spark, manifest, dest_root, f"{run_dir}/publish", on_error="warn")
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (parts.select(*keys, F.struct(F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("start"), "bytes",
                                           F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("first_line")).alias("piece"))
              .groupBy(*keys).agg(F.collect_list("piece").alias("pieces")))
    status = (names.join(counts, on=keys, how="left").join(pieces, on=keys, how="left")
              .join(published.select("target", F.col("status").alias("_copy")), on="target",
                    how="left")
              .select("target", *keys, F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                      F.when(F.col("_copy") == "failed", "failed")
                      .when(F.col("n_lines") > 0, "ok").otherwise("missing").alias("status"), "pieces"))
    status.write.mode("errorifexists").parquet(f"{run_dir}/status")
    result = spark.read.parquet(f"{run_dir}/status")
    if on_error == "raise":
        raise_if_failed(published, f"{run_dir}/status")
    if not keep_staging:
        _remove_own_folder(spark, f"{run_dir}/stage")
        _remove_own_folder(spark, f"{run_dir}/lines")
    return result


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (its staging copy)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def uri_path(spark: SparkSession, path: str) -> str:
    """Escaped path part of a folder's qualified URI, spelled as in the
    ``_metadata.file_path`` of scanned files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toUri().getRawPath().rstrip("/")


def _without_scheme(uri: Column) -> Column:
    return F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def read_delivered_lines(spark: SparkSession, dest_root: str, targets: DataFrame | None = None) -> DataFrame:
    """Lines of every file below ``dest_root``: ``target`` (path relative to the
    root), ``line_index`` (0-based position in the file) and ``data``.

    A compressed file is read by one task from start to end, and files packed
    into one task are read one after another, so a row's position in its file
    is its row id minus the file's first row id; only one number per file is
    aggregated, never a file's lines.

    With ``targets`` (a status table) only its files are returned, among them
    those in folders or under names with a leading ``_`` or ``.``, which
    Spark's readers skip.  If it tells the files' ``pieces``, these are read in parallel."""
    if targets is not None and "pieces" in targets.columns:
        return read_pieces(targets.where("status = 'ok'"), dest_root, "target")
    if targets is not None:
        hidden = F.col("target").rlike(r"(^|/)[_.]")
        seen = read_delivered_lines(spark, dest_root).where(~hidden)
        return (seen.join(targets.select("target"), on="target", how="left_semi")
                .unionByName(read_files_by_name(targets.where(hidden & (F.col("status") == "ok")), dest_root)))
    if not has_subfolder(spark, dest_root, files_count=True):
        return spark.createDataFrame([], "target string, line_index bigint, data string")
    root = uri_path(spark, dest_root)
    lines = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(dest_root).select(
        _without_scheme(F.col("_metadata.file_path")).alias("_file"), F.col("value").alias("data"),
        F.monotonically_increasing_id().alias("_row"))
    first = lines.groupBy("_file").agg(F.min("_row").alias("_first"))
    return (lines.join(first, on="_file")
            .select(decode_file_uri(F.substring("_file", len(root) + 2, 1 << 30)).alias("target"),
                    (F.col("_row") - F.col("_first")).alias("line_index"), "data"))


# --- staged export of requested customers ---------------------------------------------

def requested_rows(lines: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Export lines of the requested customers and days, and the targets.

    Returns (rows ``customer_id, day, data``, the id as by :func:`file_key`; targets ``target, customer_id,
    export_date, day``)."""
    targets = request_targets(requests).withColumn("day", F.date_format("export_date", "yyyy-MM-dd"))
    wanted = targets.select("customer_id", "day").distinct()
    rows = (exportable_lines(lines_of_days(lines, targets))
            .withColumn("day", F.date_format("dt", "yyyy-MM-dd"))
            .join(wanted, on=["customer_id", "day"], how="left_semi")
            .select(file_key(F.col("customer_id")).alias("customer_id"), "day", "data"))
    return rows, targets


def run_staged_export(spark: SparkSession, lines: DataFrame, requests: DataFrame,
                      staging_root: str, dest_root: str, on_error: str = "raise") -> DataFrame:
    """Deliver, for each requested customer and day, that customer's lines of
    that day as one sorted gzip TSV at ``<dest_root>/<target>``.

    ``lines`` is a segment line table (``path, line``); ``requests`` has
    ``customer_id, export_date, stamp, prefix``.  Staging happens in a fresh
    folder below ``staging_root``.  Returns the status per target
    (``target, customer_id, export_date, n_lines, status, pieces``); raises after the
    status is written when a copy failed and ``on_error='raise'``.
    """
    run_dir = f"{staging_root.rstrip('/')}/run-{uuid.uuid4().hex}"
    rows, targets = requested_rows(lines, requests)
    names = targets.select(file_key(F.col("customer_id")).alias("customer_id"), "day", "target")
    status = stage_and_publish(spark, rows, ["customer_id", "day"], dest_root, run_dir,
                               names=names, on_error=on_error)
    return status.select("target", customer_of_file_key(F.col("customer_id")).alias("customer_id"),
                         F.to_date("day").alias("export_date"), "n_lines", "status", "pieces")


def _staged_export_run(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    lines = read_table(spark, tables_dir, "segment_lines", "path", "line")
    requests = read_table(spark, tables_dir, "export_requests")
    run = new_run_dir(spark, "staged-export")
    status = run_staged_export(spark, lines, requests, f"{run}/staging", f"{run}/dest")
    return status, f"{run}/dest"


def staged_export_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the requested exports and report each target's status."""
    status, _ = _staged_export_run(spark, tables_dir)
    return status.drop("pieces")


def staged_segment_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the requested exports and return every delivered line with its
    target and position, read back from the delivered files."""
    status, dest = _staged_export_run(spark, tables_dir)
    return read_delivered_lines(spark, dest, status)


def staged_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the requested customers' days and list what staging wrote:
    lines, files and compressed bytes per (customer, day)."""
    lines = read_table(spark, tables_dir, "segment_lines", "path", "line")
    requests = read_table(spark, tables_dir, "export_requests")
    rows, _ = requested_rows(lines, requests)
    run = new_run_dir(spark, "staged-manifest")
    ordered, counts = save_counted(rows, ["customer_id", "day"], run)
    write_partitioned_text(ordered, f"{run}/stage", ["customer_id", "day"])
    files = (list_staged_files(spark, f"{run}/stage", ["customer_id", "day"])
             .groupBy("customer_id", "day")
             .agg(F.count(F.lit(1)).alias("n_files"), F.sum("length").alias("bytes")))
    return (files.join(counts, on=["customer_id", "day"])
            .select(customer_of_file_key(F.col("customer_id")).alias("customer_id"), F.to_date("day").alias("export_date"), "n_lines",
                    "n_files", "bytes"))


# --- request checks ---------------------------------------------------------------------

def _daily_line_counts(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """Exportable objects per (customer, day) on the requested days; other days aren't parsed."""
    lines = lines_of_days(read_table(spark, tables_dir, "segment_lines", "path", "line"), requests)
    return exportable_lines(lines).groupBy("customer_id", F.col("dt").alias("export_date")).agg(
        F.count(F.lit(1)).alias("n_lines"))


def export_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (run, customer) request: null, unknown, without data on
    the requested day, or ok."""
    requests = read_table(spark, tables_dir, "export_requests", "run_id", "customer_id",
                          "export_date").distinct()
    known = read_table(spark, tables_dir, "accounts", "customer_id").distinct() \
        .withColumn("_known", F.lit(True))
    data = _daily_line_counts(spark, tables_dir, requests)
    checked = (requests.join(known, on="customer_id", how="left")
               .join(data, on=["customer_id", "export_date"], how="left"))
    status = (F.when(F.col("customer_id").isNull(), "null_customer")
              .when(F.col("_known").isNull(), "unknown_customer")
              .when(F.col("n_lines").isNull(), "no_data").otherwise("ok"))
    return checked.select("run_id", "customer_id", status.alias("status"))


def export_duplicate_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Targets that more than one run would write."""
    requests = read_table(spark, tables_dir, "export_requests").where(
        F.col("customer_id").isNotNull())
    named = requests.select(export_target("prefix", "export_date", "stamp", "customer_id")
                            .alias("target"), "run_id")
    return (named.groupBy("target")
            .agg(F.count_distinct("run_id").alias("n_runs"),
                 F.array_sort(F.collect_set("run_id")).alias("run_ids"))
            .where(F.col("n_runs") >= 2))


def export_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: customers asked for, customers with data delivered and lines."""
    requests = read_table(spark, tables_dir, "export_requests", "run_id", "customer_id",
                          "export_date")
    runs = requests.groupBy("run_id").agg(F.min("export_date").alias("export_date"))
    asked = requests.where(F.col("customer_id").isNotNull()).select(
        "run_id", "customer_id", "export_date").distinct()
    data = _daily_line_counts(spark, tables_dir, requests)
    per_run = (asked.join(data, on=["customer_id", "export_date"], how="left")
               .groupBy("run_id").agg(F.count(F.lit(1)).alias("n_customers"),
                                      F.count("n_lines").alias("n_delivered"),
                                      F.sum("n_lines").alias("n_lines")))
    return (runs.join(per_run, on="run_id", how="left")
            .select("run_id", "export_date",
                    F.coalesce("n_customers", F.lit(0)).alias("n_customers"),
                    F.coalesce("n_delivered", F.lit(0)).alias("n_delivered"),
                    F.coalesce("n_lines", F.lit(0)).alias("n_lines")))


# --- repeated delivery after late files ---------------------------------------------------

def run_late_refresh(spark: SparkSession, lines: DataFrame, requests: DataFrame,
                     staging_root: str, dest_root: str) -> DataFrame:
    """Deliver again, in full, every requested target that has lines which arrived after it was written.

    ``lines`` also has ``arrived_at`` and ``requests`` also ``requested_at``; a target was written at the latest
    request for it.  Other files below ``dest_root`` aren't touched.  Returns ``target, written_at, n_sent, n_late``
    for every target, also left below ``staging_root``."""
    named = requests.where(F.col("customer_id").isNotNull()).withColumn(
        "target", export_target("prefix", "export_date", "stamp", "customer_id"))
    targets = named.groupBy("target", "customer_id", "export_date").agg(F.max("requested_at").alias("written_at"))
    # lines of one file arrive together, so counts per arrival stay small
    arrivals = (parse_segment_lines(lines_of_days(lines, requests))
                .where(F.col("is_object") & F.col("segments").isNotNull())
                .groupBy("customer_id", F.col("dt").alias("export_date"), "arrived_at").agg(F.count("*").alias("n")))
    late = F.col("arrived_at") > F.col("written_at")
    report = (targets.join(arrivals, on=["customer_id", "export_date"], how="left")
              .groupBy("target", "written_at")
              .agg(F.coalesce(F.sum(F.when(~late, F.col("n"))), F.lit(0)).alias("n_sent"),
                   F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("n_late")))
    path = f"{staging_root.rstrip('/')}/refresh-{uuid.uuid4().hex}"
    report.write.parquet(path)
    report = spark.read.parquet(path)
    again = named.join(report.where("n_late > 0"), on="target", how="left_semi").select(requests.columns)
    run_staged_export(spark, lines, again, staging_root, dest_root)
    return report


def late_export_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exports written before all their data had arrived, delivered again."""
    run = new_run_dir(spark, "late-refresh")
    return run_late_refresh(spark, read_table(spark, tables_dir, "segment_lines", "path", "line", "arrived_at"),
                            read_table(spark, tables_dir, "export_requests"), f"{run}/staging", f"{run}/dest")


# --- whole-feed exports ----------------------------------------------------------------

def run_direct_export(spark: SparkSession, lines: DataFrame, dest_prefix: str,
                      staging_root: str, name_format: str = "%s.tsv") -> DataFrame:
    """Write every customer's lines, all days together, as one uncompressed
    newline-delimited object ``<dest_prefix>/<customer><suffix>``.

    Lines are never buffered per customer: they stream through Spark's file
    writer and are then copied.  See :func:`file_key` for ids that cannot name a
    file.  Returns the status per object."""
    run_dir = f"{staging_root.rstrip('/')}/run-{uuid.uuid4().hex}"
    rows = exportable_lines(lines).withColumn("customer_id", file_key(F.col("customer_id")))
    status = stage_and_publish(spark, rows, ["customer_id"], dest_prefix, run_dir,
                               target=F.format_string(name_format, F.col("customer_id")),
                               compression=None)
    return status.withColumn("customer_id", customer_of_file_key(F.col("customer_id")))


def direct_segment_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every customer's lines and read them back per customer."""
    run = new_run_dir(spark, "direct-export")
    status = run_direct_export(spark, read_table(spark, tables_dir, "segment_lines", "path", "line"),
                               f"{run}/dest", f"{run}/staging")
    return read_pieces(status, f"{run}/dest", "customer_id").select("customer_id", "data")


def run_daily_export(spark: SparkSession, lines: DataFrame, accounts: DataFrame,
                     dest_root: str, staging_root: str) -> DataFrame:
    """Scheduled export: one sorted gzip TSV per active customer and data day
    at ``<dest_root>/dt=<yyyyMMdd>/<customer>-user.tsv.gz``.  Only the files
    of the exported days are replaced."""
    run_dir = f"{staging_root.rstrip('/')}/run-{uuid.uuid4().hex}"
    active = accounts.where(F.col("status") == "active").select("customer_id")
    rows = (exportable_lines(lines).join(active, on="customer_id", how="left_semi")
            .where(F.col("dt").isNotNull())
            .withColumn("customer_id", file_key(F.col("customer_id")))
            .withColumn("day", F.date_format("dt", "yyyy-MM-dd")))
    target = F.concat(F.lit("dt="), F.regexp_replace("day", "-", ""), F.lit("/"),
                      F.col("customer_id"), F.lit("-user.tsv.gz"))
    status = stage_and_publish(spark, rows, ["customer_id", "day"], dest_root, run_dir,
                               target=target)
    return status.select("target", customer_of_file_key(F.col("customer_id")).alias("customer_id"),
                         F.to_date("day").alias("dt"), "n_lines", "status", "pieces")


def daily_customer_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scheduled export and return every delivered line with its
    customer, day and position."""
    run = new_run_dir(spark, "daily-export")
    status = run_daily_export(spark, read_table(spark, tables_dir, "segment_lines", "path", "line"),
                              read_table(spark, tables_dir, "accounts", "customer_id", "status"),
                              f"{run}/dest", f"{run}/staging")
    return read_pieces(status, f"{run}/dest", "customer_id", "dt")


def split_by_key_safety(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows a per-key export writes, rows it refuses with a ``reason``):
    ``unsafe_key`` when the key cannot name a file, else ``no_record`` when
    there is no line to write."""
    bad_key = unsafe_key(F.col("key"))
    rejected = rows.where(bad_key | F.col("data").isNull()).withColumn(
        "reason", F.when(bad_key, "unsafe_key").otherwise("no_record"))
    return rows.where(~bad_key & F.col("data").isNotNull()), rejected


def keyed_record_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed records the per-key export does not write, with the reason."""
    records = read_table(spark, tables_dir, "keyed_records", "record_id", "key", "record")
    _, rejected = split_by_key_safety(keyed_record_lines(records))
    return rejected.select("record_id", "key", "reason")


def run_file_per_key(spark: SparkSession, rows: DataFrame, dest_dir: str, staging_root: str,
                     name_format: str = "%s.txt") -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` (``key, data``) as one plain text file per key,
    ``<dest_dir>/<key>.txt``, replacing any file of that name.

    Returns (status per file, rows not written with a reason).  Every
    written line lands exactly once in exactly one file."""
    run_dir = f"{staging_root.rstrip('/')}/run-{uuid.uuid4().hex}"
    good, rejected = split_by_key_safety(rows)
    status = stage_and_publish(spark, good, ["key"], dest_dir, run_dir,
                               target=F.format_string(name_format, F.col("key")),
                               compression=None)
    return status, rejected


def keyed_record_lines(records: DataFrame) -> DataFrame:
    """Export lines of keyed records: ``key, data`` where data is uid, TAB,
    sids joined by ``,``; NULL when the record or its list is missing."""
    record = F.col("record")
    line = F.when(record.isNotNull() & record["sids"].isNotNull(),
                  segment_line(record["uid"], record["sids"], strict=False))
    return records.select("record_id", "key", line.alias("data"))


def multi_file_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write keyed records as one text file per key and read the files back."""
    run = new_run_dir(spark, "file-per-key")
    records = read_table(spark, tables_dir, "keyed_records", "record_id", "key", "record")
    status, _ = run_file_per_key(spark, keyed_record_lines(records), f"{run}/dest",
                                 f"{run}/staging")
    return (read_delivered_lines(spark, f"{run}/dest", status)
            .select(F.col("target").alias("file_name"), "data"))
