"""Column expressions that read a file's vintage and destination from its root-relative path.

A path is ``[prefix/]<dated dir>/<schema dir>/<table dir>/<file>``; segments count from the end,
so prefixes before the dated directory are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def segments(path: Column | str) -> Column:
    return F.split(F.col(path) if isinstance(path, str) else path, "/")


def segment_from_end(path: Column | str, n: int) -> Column:
    """The n-th segment counted from the end (1 is the file name); null when too short."""
    return F.try_element_at(segments(path), F.lit(-n))


def n_segments(path: Column | str) -> Column:
    return F.size(segments(path)).cast("int")


def dated_dir(path: Column | str) -> Column:
    return segment_from_end(path, 4)


def vintage_text(path: Column | str) -> Column:
    """The first run of eight ASCII digits in the dated directory, or null."""
    return F.nullif(F.regexp_extract(dated_dir(path), "[0-9]{8}", 0), F.lit(""))


def vintage(path: Column | str) -> Column:
    """The delivery date; null when the digits are not a real yyyyMMdd date."""
    return F.try_to_date(vintage_text(path), "yyyyMMdd")


def dest_schema(path: Column | str, suffix: str = "") -> Column:
    return F.concat(F.upper(segment_from_end(path, 3)), F.lit(suffix))


def parent_directory(path: Column | str) -> Column:
    return F.upper(segment_from_end(path, 3))


def dest_table(path: Column | str) -> Column:
    return F.upper(segment_from_end(path, 2))


def file_name(path: Column | str) -> Column:
    return F.upper(segment_from_end(path, 1))


def file_id(path: Column | str) -> Column:
    """Stable id of a file: ``<TABLE>_<DATED DIR>_<MD5 of the path>``, upper-cased.

    The hash covers the root-relative path as UTF-8 text, never the content, so a copy at a
    new path gets a new id and a file rewritten in place keeps its id.
    """
    p = F.col(path) if isinstance(path, str) else path
    return F.upper(F.concat_ws("_", dest_table(p), dated_dir(p), F.md5(p)))


def is_hidden(path: Column | str) -> Column:
    """True when any segment starts with '_' or '.'."""
    p = F.col(path) if isinstance(path, str) else path
    return p.rlike(r"(^|/)[_.]")


def micros_to_ntz(micros: Column) -> Column:
    """Microseconds since the epoch as a zone-free timestamp, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def nanos_to_micros(nanos: Column) -> Column:
    return F.floor(nanos.cast("decimal(20,0)") / F.lit(1000)).cast("long")


def nanos_to_ntz(nanos: Column) -> Column:
    """Nanoseconds since the epoch, floored to the microsecond, as a zone-free timestamp."""
    return micros_to_ntz(nanos_to_micros(nanos))
