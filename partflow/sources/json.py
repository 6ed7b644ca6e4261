"""JSON sources.

The segment and profile feeds arrive as JSON-lines files.  They are bound to
declared schemas with ``from_json`` (JVM-side, no schema-inference pass), which also
tells lines that are one JSON object from all others, so one pass yields both
the records and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partflow.functions.lines import is_blank
from partflow.functions.paths import decode_file_uri, dt_of_path
from partflow.schemas import SEGMENTS
from partflow.sources.text import read_text_lines

#: stands in an object that is appended to every line while it is parsed; it has to come out as that object
_END_MARK = "end of line 5d0c1f7a"

_PARSE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Profiles are first bound with every scalar as text, then converted with
# try_cast, so an unexpected value type never turns a valid object into a
# malformed line.
_PROFILE_TEXT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("system", T.ArrayType(T.StructType([
        T.StructField(name, T.StringType())
        for name in ("confidence", "created", "key", "owner", "value", "version")]))),
    T.StructField("attributes", T.ArrayType(T.StringType())),
])

#: fields a ``system`` element can set, with their types
SYSTEM_FIELDS = {"version": "string", "confidence": "double", "created": "bigint",
                 "owner": "string"}


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON-lines files.  Without a schema Spark infers one (an extra
    pass over the data); blank lines are skipped."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def bind_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind a frame to a record schema by field name, casting values.

    Unlike ``DataFrame.to``, a column the schema needs but the frame lacks is
    an error rather than a column of NULLs.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"cannot bind to schema: missing column(s) {missing}")
    return df.to(schema)


def _with_parsed(lines: DataFrame, line_col: str, schema: T.StructType) -> DataFrame:
    """``lines`` with ``_parsed``, the line's JSON object bound to ``schema``; NULL for any other line.

    As the first element of a list, followed by an object with a mark, a line is read to its end, so text,
    brackets or further objects after the first one are noticed.  A field of another type than declared is NULL and
    leaves the others as they are.  Exploding a list of one keeps every row and parses it once: filters on
    the fields stay above it instead of each taking a copy of the parse into the scan."""
    first_field = schema.fields[0].name
    listed = F.from_json(F.concat(F.lit("["), F.col(line_col), F.lit(f',{{"{first_field}":"{_END_MARK}"}}]')),
                         T.ArrayType(schema), _PARSE_OPTIONS)
    whole = (F.size("_listed") == 2) & (F.get("_listed", 1)[first_field] == _END_MARK)
    return (lines.select("*", F.explode_outer(F.array(listed)).alias("_listed"))
            .withColumn("_parsed", F.when(whole, F.get("_listed", 0))).drop("_listed"))


def parse_segment_lines(lines: DataFrame, line_col: str = "line",
                        path_col: str | None = "path") -> DataFrame:
    """Parse a table of segment-feed lines.

    Adds ``blank`` (empty or white space only), ``is_object`` (the line is a
    JSON object), ``customer_id``, ``user_id``, ``segments`` (elements as
    decimal text, so ``300`` and ``"300"`` agree; NULL elements kept) and, when
    the table has a path column, ``dt`` from its leading ``dt=`` folder.
    Fields of lines that are not objects are NULL.
    """
    parsed = _with_parsed(lines, line_col, SEGMENTS)
    cols = [F.col(c) for c in lines.columns] + [
        is_blank(F.col(line_col)).alias("blank"),
        F.col("_parsed").isNotNull().alias("is_object"),
        F.col("_parsed.customerId").alias("customer_id"),
        F.col("_parsed.userId").alias("user_id"),
        F.col("_parsed.segments").alias("segments"),
    ]
    if path_col is not None and path_col in lines.columns:
        cols.append(dt_of_path(F.col(path_col)).alias("dt"))
    return parsed.select(*cols)


def _first_set(system: Column, field: str, type_name: str) -> Column:
    """Value of ``field`` from the first element that sets it, directly or as
    a ``{key, value}`` pair, converted to ``type_name``."""
    values = F.transform(system, lambda e: F.coalesce(
        e[field], F.when(e["key"] == F.lit(field), e["value"])))
    first = F.get(F.filter(values, lambda v: v.isNotNull()), 0)
    return first if type_name == "string" else first.try_cast(type_name)


def parse_profile_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse a table of profile-feed lines.

    Adds ``blank``, ``is_object``, ``id``, ``system`` (the element list, each
    element a struct of confidence, created, key, owner, value, version with
    unset fields NULL), ``has_system`` (present and not NULL), ``attributes``
    (integers) and the flattened fields ``version``, ``confidence``,
    ``created`` and ``owner``, each from the first element that sets it either
    directly or as a key/value pair.
    """
    parsed = _with_parsed(lines, line_col, _PROFILE_TEXT)
    raw_system = F.col("_parsed.system")
    typed_system = F.transform(raw_system, lambda e: F.struct(
        e["confidence"].try_cast("double").alias("confidence"),
        e["created"].try_cast("bigint").alias("created"),
        e["key"].alias("key"), e["owner"].alias("owner"),
        e["value"].alias("value"), e["version"].alias("version")))
    staged = parsed.select(
        *[F.col(c) for c in lines.columns],
        is_blank(F.col(line_col)).alias("blank"),
        F.col("_parsed").isNotNull().alias("is_object"),
        F.col("_parsed.id").alias("id"),
        raw_system.alias("_raw_system"),
        typed_system.alias("system"),
        F.transform("_parsed.attributes", lambda x: x.try_cast("bigint")).alias("attributes"))
    return staged.select(
        *[F.col(c) for c in lines.columns], "blank", "is_object", "id", "system",
        F.col("system").isNotNull().alias("has_system"), "attributes",
        *[_first_set(F.col("_raw_system"), name, t).alias(name)
          for name, t in SYSTEM_FIELDS.items()])


def read_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """The lines of a feed's JSON-lines files below ``root`` as a line table: ``path`` (from the file's
    ``dt=`` folder on, if it has one) and ``line``."""
    path = decode_file_uri(F.col("_metadata.file_path"))
    return read_text_lines(spark, root).select(
        F.regexp_replace(path, r"^.*/(dt=\d{4}-\d{2}-\d{2}/)", "$1").alias("path"), F.col("value").alias("line"))


def read_placed_feed_files(spark: SparkSession, root: str, arrivals: DataFrame | None = None) -> DataFrame:
    """:func:`read_feed_files` with ``position``, which sorts the lines of a file, and ``arrived_at``: the file's
    modification time, or its time in ``arrivals`` (``path, arrived_at``, one row per file) if given."""
    # a large file is read in blocks, and row numbers ascend within each
    position = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    path = decode_file_uri(F.col("_metadata.file_path"))
    lines = read_text_lines(spark, root).select(
        F.regexp_replace(path, r"^.*/(dt=\d{4}-\d{2}-\d{2}/)", "$1").alias("path"), position.alias("position"),
        F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("arrived_at"))
    return lines if arrivals is None else lines.drop("arrived_at").join(arrivals, on="path", how="left")


def read_segment_files(spark: SparkSession, root: str) -> DataFrame:
    """Segment files below ``root``, parsed as by :func:`parse_segment_lines`."""
    return parse_segment_lines(read_feed_files(spark, root))


def read_profile_files(spark: SparkSession, root: str) -> DataFrame:
    """Profile files below ``root``, parsed as by :func:`parse_profile_lines`."""
    return parse_profile_lines(read_feed_files(spark, root))
