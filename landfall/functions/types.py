"""Arrow source types of footer columns, and what the loader makes of them.

Footer types are Arrow type names such as ``decimal128(18, 0)``, ``timestamp[ns]`` or ``bool``.
Three views exist for each:

* the *declared* type, the SQL type text a table definition uses for the column;
* the *read* type, the Spark type that reads the stored column without loss;
* the *target* type, the Spark type of the column in the destination table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.paths import nanos_to_micros, nanos_to_ntz

_DECIMAL = re.compile(r"^decimal(?:128|256)?\((\d+),\s*(\d+)\)$")
_TIMESTAMP = re.compile(r"^timestamp\[(s|ms|us|ns)(?:,\s*tz=(.+))?\]$")
_NESTED = re.compile(r"^(?:large_)?(list|struct|map)<(.*)>$", re.DOTALL)
_MAP_NAME = re.compile(r" \('[^']*'\)$")  # a stored map's name follows its value type

# The five declared-type renamings, applied to the type text only (never to column names):
# decimal128 -> DECIMAL, bool -> VARCHAR(20), date32[day] -> DATE,
# timestamp[ns] -> TIMESTAMP, string -> VARCHAR(10000).  Other names are kept as they are.
DECLARED_TYPES = {
    "bool": "VARCHAR(20)",
    "date32[day]": "DATE",
    "timestamp[ns]": "TIMESTAMP",
    "string": "VARCHAR(10000)",
}

_SIMPLE_READ = {
    "bool": T.BooleanType(),
    "string": T.StringType(),
    "large_string": T.StringType(),
    "date32[day]": T.DateType(),
    "int8": T.ByteType(),
    "int16": T.ShortType(),
    "int32": T.IntegerType(),
    "int64": T.LongType(),
    "uint8": T.ShortType(),
    "uint16": T.IntegerType(),
    "uint32": T.LongType(),
    "uint64": T.DecimalType(20, 0),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "binary": T.BinaryType(),
    "large_binary": T.BinaryType(),
}


def declared_type(source_type: str) -> str:
    m = _DECIMAL.match(source_type)
    if m and source_type.startswith("decimal128"):
        return "DECIMAL" + source_type[len("decimal128"):]
    return DECLARED_TYPES.get(source_type, source_type)


def declared_type_col(source_type: Column) -> Column:
    """Column form of :func:`declared_type`."""
    expr = F.when(source_type.startswith("decimal128("),
                  F.concat(F.lit("DECIMAL"), F.substring(source_type, 11, 1 << 20)))
    for src, dst in DECLARED_TYPES.items():
        expr = expr.when(source_type == F.lit(src), F.lit(dst))
    return expr.otherwise(source_type)


def _parts(inner: str) -> list[str]:
    """Cut the inside of a nested type's name at the commas that are not within brackets."""
    parts, depth = [""], 0
    for c in inner:
        depth += (c in "<([") - (c in ">)]")
        if c == "," and depth == 0:
            parts.append("")
        else:
            parts[-1] += c
    return [p.strip().removesuffix(" not null") for p in parts]


def _nested_type(kind: str, inner: str) -> T.DataType:
    parts = _parts(inner)
    if kind == "map":
        return T.MapType(read_type(parts[0]), read_type(_MAP_NAME.sub("", parts[1])))
    fields = [p.partition(": ") for p in parts if p]
    if kind == "struct":
        return T.StructType([T.StructField(name, read_type(t)) for name, _, t in fields])
    return T.ArrayType(read_type(fields[0][2]))


def read_type(source_type: str) -> T.DataType:
    """Spark type that reads the stored column; nanosecond timestamps are read as raw longs, and stay
    so within lists, structs and maps."""
    m = _NESTED.match(source_type)
    if m:
        return _nested_type(m.group(1), m.group(2))
    m = _DECIMAL.match(source_type)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    m = _TIMESTAMP.match(source_type)
    if m:
        if m.group(1) == "ns":
            return T.LongType()
        return T.TimestampType() if m.group(2) else T.TimestampNTZType()
    if source_type in _SIMPLE_READ:
        return _SIMPLE_READ[source_type]
    raise ValueError(f"unsupported source type {source_type!r}")


def target_type(source_type: str, native_types: bool = False) -> T.DataType:
    """Default target type for a column first seen with ``source_type``."""
    if source_type == "bool":
        return T.BooleanType() if native_types else T.StringType()
    m = _TIMESTAMP.match(source_type)
    if m:
        return T.TimestampType() if m.group(2) else T.TimestampNTZType()
    return read_type(source_type)


def convert(col: Column, source_type: str, target: T.DataType) -> Column:
    """Convert a column read with ``read_type(source_type)`` to ``target``.

    Nanosecond timestamps are floored to the microsecond (those with a zone are moments in time,
    whatever the session's zone), booleans become the text
    ``True``/``False`` for text targets, doubles round half up when cast to decimals.
    """
    m = _TIMESTAMP.match(source_type)
    if m and m.group(1) == "ns" and m.group(2):
        col = F.timestamp_micros(nanos_to_micros(col))
    elif m and m.group(1) == "ns":
        col = nanos_to_ntz(col)
        if isinstance(target, T.TimestampNTZType):
            return col
    if source_type == "bool" and isinstance(target, T.StringType):
        return F.when(col, F.lit("True")).when(~col, F.lit("False"))
    return col.cast(target)
