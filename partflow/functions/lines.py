"""Expressions that classify input lines and format output lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: a well-formed user id: exactly 28 characters of A-Z, a-z, 0-9, '-' and '_'
VALID_ID_PATTERN = r"^[A-Za-z0-9_-]{28}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one of white space only."""
    return _col(line).rlike(r"^\s*\z")


def is_valid_id(line: Column | str) -> Column:
    """True when the text is a well-formed user id, nothing trimmed."""
    return _col(line).rlike(VALID_ID_PATTERN)


def segment_line(user_id: Column | str, segments: Column | str, *,
                 strict: bool = True) -> Column:
    """Export line of one record: user id, a tab, then the segments joined by ``,``.

    A NULL user id or NULL element prints ``null``; an empty list leaves the
    id and the tab.  Nothing is escaped.  A NULL list has no line: with
    ``strict`` it raises, otherwise the line is NULL.
    """
    segs = _col(segments)
    line = F.concat(F.coalesce(_col(user_id), F.lit("null")), F.lit("\t"),
                    F.array_join(segs, ",", "null"))
    if strict:
        return F.when(segs.isNull(), F.raise_error(
            F.lit("segment list is NULL; such a record has no export line"))).otherwise(line)
    return line


def export_target(prefix: Column | str, export_date: Column | str, stamp: Column | str,
                  customer_id: Column | str) -> Column:
    """Target name ``<prefix>/dt=<yyyyMMdd>/<stamp>-<customer>-user.tsv.gz``.

    Trailing ``/`` are removed from the prefix.
    """
    return F.concat(F.regexp_replace(_col(prefix), "/+$", ""), F.lit("/dt="),
                    F.date_format(_col(export_date), "yyyyMMdd"), F.lit("/"),
                    _col(stamp), F.lit("-"), _col(customer_id), F.lit("-user.tsv.gz"))
