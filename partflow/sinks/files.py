"""File sinks.

Spark's own writer does the heavy lifting: it shuffles, sorts and compresses
in parallel and commits atomically.  It cannot choose file names, so
delivery under an exact name is a second, cheap step: a manifest of the staged
files (listed without reading them) is copied byte for byte on executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.sinks import fs as fs_helpers
from partflow.sinks.fs import to_pyarrow_uri

# The copy function runs in executor Python workers.  Shipping this module and
# its path helpers by value means workers need only pyarrow, not an installed
# copy of this package.
cloudpickle.register_pickle_by_value(fs_helpers)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: schema of the status rows the publisher reports, one per target
PUBLISH_STATUS = "target string, parts int, bytes bigint, status string, error string"

#: About so many bytes of delivered files are read by one task.
READ_BYTES = 32 << 20


def write_partitioned_text(df: DataFrame, root: str, partition_by: Sequence[str],
                           compression: str | None = "gzip",
                           mode: str = "overwrite") -> None:
    """Write the one string column of ``df`` as text under
    ``<root>/<col>=<value>/``.  The partition values appear only in folder
    names.  With ``mode='overwrite'`` the whole root is replaced."""
    writer = df.write.mode(mode).partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(root)


def _write_key_files(keys: Sequence[str], stage_dir: str, compression: str | None):
    """A function that writes one file for every run of rows with equal ``keys`` and reports it."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        import pyarrow.compute as pc
        from pyarrow import fs as pafs
        from pyspark import TaskContext

        fs, folder = pafs.FileSystem.from_uri(to_pyarrow_uri(stage_dir))
        part, own = TaskContext.get().partitionId(), uuid.uuid4().hex  # another attempt writes other files
        suffix = ".gz" if compression == "gzip" else ""
        current, stream, done, n_lines = None, None, [], 0

        def close() -> None:
            if stream is not None:
                stream.close()
                name = f"{own}-{len(done)}{suffix}"
                done.append((*current, part, f"{stage_dir}/{name}", n_lines, fs.get_file_info(f"{folder}/{name}").size))

        for batch in batches:
            if not len(batch):
                continue
            lines = pc.binary_join_element_wise(batch["data"].cast(pa.large_string()), pa.scalar("", pa.large_string()),
                                                pa.scalar("\n", pa.large_string()))
            ends, text = lines.buffers()[1], lines.buffers()[2]
            ends = memoryview(ends).cast("q")
            starts = [0]
            if len(batch) > 1:
                same = [pc.equal(batch[k].slice(1), batch[k].slice(0, len(batch) - 1)) for k in keys]
                all_same = same[0]
                for other in same[1:]:
                    all_same = pc.and_(all_same, other)
                starts += [i + 1 for i in pc.indices_nonzero(pc.invert(all_same)).to_pylist()]
            for first, last in zip(starts, [*starts[1:], len(batch)]):
                key = tuple(batch[k][first].as_py() for k in keys)
                if key != current:
                    close()
                    current, n_lines = key, 0
                    stream = fs.open_output_stream(f"{folder}/{own}-{len(done)}{suffix}", compression=compression)
                block = text.slice(ends[first], ends[last] - ends[first])
                stream.write(block)
                n_lines += int(np.count_nonzero(np.frombuffer(block, np.uint8) == 10))  # a value may hold line ends
        close()
        columns = list(zip(*done)) or [()] * (len(keys) + 4)
        kinds = [pa.string()] * len(keys) + [pa.int32(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*keys, "part", "source", "lines", "bytes"])

    return write


def write_files_by_key(ordered: DataFrame, keys: Sequence[str], stage_dir: str, report_dir: str,
                       compression: str | None = "gzip") -> DataFrame:
    """Write the ``data`` lines of ``ordered``, whose partitions are sorted by ``keys`` (strings, never NULL), as one file per
    key and partition straight into the folder ``stage_dir``.

    Returns ``keys..., part, source, lines, bytes``: the partition, the file and its size, one row each, kept in ``report_dir``.  Only files of
    successful tasks are reported, so repeated tasks do no harm."""
    jvm = ordered.sparkSession.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(stage_dir)
    folder.getFileSystem(ordered.sparkSession.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    schema = ", ".join([*(f"`{k}` string" for k in keys), "part int", "source string", "lines bigint", "bytes bigint"])
    ordered.select(*keys, "data").mapInArrow(_write_key_files(list(keys), stage_dir, compression), schema).write.parquet(report_dir)
    return ordered.sparkSession.read.schema(schema).parquet(report_dir)


def _copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assemble each target from its parts, byte for byte and in part order;
    runs inside executor tasks on rows sorted by (target, part)."""
    import uuid

    from pyarrow import fs as pafs
    from pyspark import TaskContext

    ctx = TaskContext.get()
    attempt = f"{ctx.stageId()}-{ctx.partitionId()}-{ctx.attemptNumber()}" if ctx else "0"
    out = {"target": [], "parts": [], "bytes": [], "status": [], "error": []}
    current = {}

    def open_target(name, uri):
        current.clear()
        current.update(name=name, parts=0, bytes=0, error=None, stream=None)
        try:
            fs, path = pafs.FileSystem.from_uri(to_pyarrow_uri(uri))
            parent, _, base = path.rpartition("/")
            if fs.type_name == "s3":
                # an object appears when its stream is closed, and moving it would copy it, up to 5 GB at most
                tmp = path
            else:
                fs.create_dir(parent, recursive=True)
                tmp = f"{parent}/.{base}.{attempt}-{uuid.uuid4().hex}.tmp"
            current.update(fs=fs, path=path, tmp=tmp,
                           stream=fs.open_output_stream(tmp, compression=None))
        except Exception as exc:  # reported in the status row of the target
            current["error"] = f"{type(exc).__name__}: {exc}"

    def append(source):
        if current["error"] is not None:
            return
        try:
            src_fs, src_path = pafs.FileSystem.from_uri(to_pyarrow_uri(source))
            with src_fs.open_input_stream(src_path, compression=None) as src:
                while True:
                    chunk = src.read(8 << 20)
                    if not chunk:
                        break
                    current["stream"].write(chunk)
                    current["bytes"] += len(chunk)
            current["parts"] += 1
        except Exception as exc:  # reported in the status row of the target
            current["error"] = f"{type(exc).__name__}: {exc}"

    def close_target():
        if not current:
            return
        try:
            if current.get("stream") is not None:
                current["stream"].close()
                if current["error"] is None:
                    if current["tmp"] != current["path"]:
                        current["fs"].move(current["tmp"], current["path"])
                else:
                    current["fs"].delete_file(current["tmp"])
        except Exception as exc:  # reported in the status row of the target
            current["error"] = current["error"] or f"{type(exc).__name__}: {exc}"
        failed = current["error"] is not None
        out["target"].append(current["name"])
        out["parts"].append(current["parts"])
        out["bytes"].append(None if failed else current["bytes"])
        out["status"].append("failed" if failed else "ok")
        out["error"].append(current["error"])
        current.clear()

    for batch in batches:
        for name, uri, source in zip(batch.column("target").to_pylist(),
                                     batch.column("target_uri").to_pylist(),
                                     batch.column("source").to_pylist()):
            if current.get("name") != name:
                close_target()
                open_target(name, uri)
            append(source)
    close_target()
    yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
        ("target", pa.string()), ("parts", pa.int32()), ("bytes", pa.int64()),
        ("status", pa.string()), ("error", pa.string())]))


def source_folder(source: Column) -> Column:
    """Folder holding a staged file."""
    return F.regexp_replace(source, "/[^/]*$", "")


def check_one_origin_per_target(manifest: DataFrame) -> None:
    """Refuse a manifest in which files of two different origins (staging
    folders) would land on one target, or two files claim the same part."""
    part = F.col("part") if "part" in manifest.columns else F.lit(0)
    clashes = (manifest.groupBy("target")
               .agg(F.count_distinct(source_folder(F.col("source"))).alias("origins"),
                    F.count(F.lit(1)).alias("files"), F.count_distinct(part).alias("parts"))
               .where((F.col("origins") > 1) | (F.col("files") > F.col("parts")))
               .limit(5).collect())
    if clashes:
        names = ", ".join(r["target"] for r in clashes)
        raise ValueError(f"several staged files compete for one target: {names}")


def publish_files(spark: SparkSession, manifest: DataFrame, dest_root: str,
                  status_dir: str, on_error: str = "raise") -> DataFrame:
    """Deliver staged files byte for byte to ``<dest_root>/<target>``.

    ``manifest`` has ``source`` (a staged file), ``target`` (a name relative
    to ``dest_root``) and optionally ``part``: a target made of several
    parts receives their bytes concatenated in part order (for gzip parts
    this is a valid multi-member gzip file).  Targets are assembled in
    parallel on executors; each is written under a private temporary name
    and then moved into place, so a retried task never leaves a partial file
    under the target name.  The status rows (one per target) are written to
    ``status_dir`` once and read back, so the copy runs exactly once,
    eagerly.  With ``on_error='raise'`` a failed target raises after the
    status has been written; ``'warn'`` only reports it.
    """
    check_one_origin_per_target(manifest)
    root = dest_root.rstrip("/")
    part = F.col("part") if "part" in manifest.columns else F.lit(0)
    work = manifest.select("source", "target", part.alias("part"),
                           F.concat(F.lit(root + "/"), F.col("target")).alias("target_uri"))
    n_targets = work.select("target").distinct().count()
    tasks = max(1, min(n_targets, spark.sparkContext.defaultParallelism * 4))
    work = work.repartition(tasks, "target").sortWithinPartitions("target", "part")
    work.mapInArrow(_copy_partition, PUBLISH_STATUS).write.mode("errorifexists").parquet(status_dir)
    status = spark.read.parquet(status_dir)
    if on_error == "raise":
        raise_if_failed(status, status_dir)
    return status


def raise_if_failed(published: DataFrame, status_dir: str) -> None:
    """Raise when a target of :func:`publish_files` failed, naming a few and the folder with the full status."""
    failed = published.where(F.col("status") == "failed").limit(3).collect()
    if failed:
        detail = "; ".join(f"{r.target}: {r.error}" for r in failed)
        raise RuntimeError(f"publishing failed for some targets (status in {status_dir}): {detail}")


def _lines_of_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each file in turn, a few megabytes at a time."""
    from pyarrow import fs as pafs

    def block(target, first, lines):
        return pa.RecordBatch.from_pydict({
            "target": pa.array([target] * len(lines), pa.string()),
            "line_index": pa.array(range(first, first + len(lines)), pa.int64()),
            "data": pa.array([line.decode("utf-8", "replace") for line in lines], pa.string())})

    for batch in batches:
        for target, uri in zip(batch.column("target").to_pylist(), batch.column("uri").to_pylist()):
            fs, path = pafs.FileSystem.from_uri(to_pyarrow_uri(uri))
            first, rest = 0, b""
            with fs.open_input_stream(path, compression="detect") as stream:
                while chunk := stream.read(4 << 20):
                    *lines, rest = (rest + chunk).split(b"\n")
                    yield block(target, first, lines)
                    first += len(lines)
            if rest:
                yield block(target, first, [rest])


def read_files_by_name(files: DataFrame, root: str) -> DataFrame:
    """``target, line_index, data`` for every line of the files ``<root>/<target>``, whatever their names."""
    named = files.select("target", F.concat(F.lit(root.rstrip("/") + "/"), "target").alias("uri"))
    return named.repartition("target").mapInArrow(_lines_of_files, "target string, line_index bigint, data string")


def _lines_of_pieces(columns: Sequence[str]):
    """A function that reads pieces of files (``uri, start, bytes, first_line``) a few megabytes at a time."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        def block(batch, i, first, text):
            data = np.frombuffer(text, np.uint8)
            ends = np.flatnonzero(data == 10)
            offsets = np.concatenate([[0], ends - np.arange(len(ends))]).astype(np.int32)
            lines = pa.StringArray.from_buffers(len(ends), pa.py_buffer(offsets), pa.py_buffer(data[data != 10]))
            return pa.RecordBatch.from_arrays([*(pa.repeat(batch[c][i], len(ends)) for c in columns),
                                               pa.array(np.arange(first, first + len(ends))), lines], [*columns, "line_index", "data"])

        for batch in batches:
            for i, piece in enumerate(batch.select(["uri", "start", "bytes", "first_line"]).to_pylist()):
                fs, path = pafs.FileSystem.from_uri(to_pyarrow_uri(piece["uri"]))
                first, rest = piece["first_line"], b""
                with fs.open_input_file(path) as whole:
                    stream = whole.get_stream(piece["start"], piece["bytes"])
                    if path.endswith(".gz"):
                        stream = pa.CompressedInputStream(stream, "gzip")
                    while chunk := stream.read(4 << 20):
                        head, end, tail = chunk.rpartition(b"\n")
                        if end:
                            lines = block(batch, i, first, rest + head + end)
                            yield lines
                            first, rest = first + len(lines), tail
                        else:
                            rest += chunk
    return read


def read_pieces(files: DataFrame, root: str, *columns: str) -> DataFrame:
    """``columns..., line_index, data`` for every line of the files ``<root>/<target>``, with each line's position in its file.

    ``files`` has ``target``, the ``columns`` and ``pieces``: what each file was put together from, as structs of
    ``start, bytes, first_line``.  Pieces are read by different tasks, compressed ones too, and lines are never
    shuffled, so a large file is shared out."""
    pieces = files.select(*columns, F.concat(F.lit(root.rstrip("/") + "/"), "target").alias("uri"), F.inline("pieces"))
    schema = ", ".join(f"`{c}` {files.schema[c].dataType.simpleString()}" for c in columns)
    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism
    n_bytes = pieces.agg(F.sum("bytes")).first()[0] or 0
    return (pieces.repartition(max(tasks, n_bytes // READ_BYTES), "uri", "start")
            .mapInArrow(_lines_of_pieces(columns), f"{schema}, line_index bigint, data string"))


def write_text_file(df: DataFrame, column: Column | str, dest_path: str, work_dir: str) -> None:
    """Write the rows of one string column as a single text file at exactly
    ``dest_path``, each line ending in a newline, replacing that file only.

    Meant for small outputs such as a report line; the rows are gathered into
    one task."""
    col = F.col(column) if isinstance(column, str) else column
    staged = f"{work_dir.rstrip('/')}/text-file"
    df.select(col.alias("value")).coalesce(1).write.mode("errorifexists").text(staged)
    parent, _, name = dest_path.rstrip("/").rpartition("/")
    spark = df.sparkSession
    listing = (spark.read.format("binaryFile").load(staged)
               .select(F.col("path").alias("source"), F.lit(name).alias("target")))
    publish_files(spark, listing, parent, f"{work_dir.rstrip('/')}/text-file-status")
