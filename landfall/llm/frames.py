"""Small DataFrame helpers that the text operators share."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_fields(df: DataFrame, result: Column, fields: list[str]) -> DataFrame:
    """Add a struct's fields as columns; each replaces a column that has its name already."""
    taken = {f.lower() for f in fields}
    held = [c for c in df.columns if c.lower() not in taken]
    box = "_result"
    while box in held:
        box += "_"
    return df.select(*[F.col(quoted(c)) for c in held], result.alias(box)).select(
        *[F.col(quoted(c)) for c in held], *[F.col(quoted(box))[f].alias(f) for f in fields])


def shared_folder(spark: SparkSession) -> str:
    """A new folder under the session's checkpoint directory, which all executors share."""
    top = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not top:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return os.path.join(top, f"llm-{uuid.uuid4().hex}")


#: Folders that this process has made for intermediate results and not dropped.
_folders: list[str] = []


def stored_folders() -> list[str]:
    return list(_folders)


def drop_stored(spark: SparkSession, folders: list[str]) -> None:
    """Delete intermediate results of this process; frames that read them can no longer be computed."""
    for folder in folders:
        if folder in _folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            _folders.remove(folder)


def stored(df: DataFrame) -> DataFrame:
    """Write a frame once and read it back: lost executors then reread files instead of recomputing."""
    path = shared_folder(df.sparkSession)
    _folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
