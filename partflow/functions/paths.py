"""Expressions over file paths and folder names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def partition_value(folder: Column | str) -> Column:
    """Value of a ``name=value`` folder: the second ``=``-separated piece.

    ``type=raw`` gives ``raw``, ``type=x=y`` gives ``x`` and ``kind=x`` gives
    ``x``; case and blanks are kept.  A name without ``=`` or with nothing
    between the first ``=`` and the next one (``plain``, ``type=``) gives NULL.
    """
    piece = F.get(F.split(_col(folder), "=", -1), 1)
    return F.nullif(piece, F.lit(""))


def has_partition_value(folder: Column | str) -> Column:
    """True when :func:`partition_value` of the folder is not NULL."""
    return partition_value(folder).isNotNull()


def folder_of_path(path: Column | str) -> Column:
    """Name of the immediate parent folder of a ``/``-separated path.

    NULL for a path without a folder.
    """
    parts = F.split(_col(path), "/", -1)
    return F.get(parts, F.size(parts) - 2)


def decode_file_uri(uri: Column | str) -> Column:
    """Turn the URI of a scanned file (``_metadata.file_path``) back into its
    on-disk spelling.  Spark escapes blanks and ``%`` but leaves ``+`` alone,
    while ``url_decode`` reads ``+`` as a blank, so ``+`` is protected first."""
    return F.url_decode(F.replace(_col(uri), F.lit("+"), F.lit("%2B")))


def dt_of_path(path: Column | str) -> Column:
    """Date of the leading ``dt=yyyy-MM-dd/`` folder of a relative path."""
    day = F.regexp_extract(_col(path), r"^dt=(\d{4}-\d{2}-\d{2})/", 1)
    return F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")
