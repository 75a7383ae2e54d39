"""Cut a corpus into shards of nearly equal bytes by sampled splitters.

Rows are ordered by a key, here the hash of their text, so copies stay together.  Keys drawn with a
chance in proportion to the row's size give the boundaries of many small ranges; ranges that turn
out too full, such as one text with very many copies, are divided further.  Neighbouring ranges then
make up the shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.frames import stored

#: Ranges for each shard at least, rows in a range about at most, and keys drawn for each range.
RANGES_PER_SHARD = 256
RANGE_ROWS = 1_000_000
MOST_RANGES = 65_536
KEYS_PER_RANGE = 8


def text_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of a text and one for its end; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def splitters(rows: DataFrame, n_ranges: int, total: int) -> np.ndarray:
    """Boundaries of ranges of about equal size, from a sample whose size is set by the number of ranges."""
    rate = n_ranges * KEYS_PER_RANGE / total
    chance = F.pmod(F.xxhash64("_row", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.where(chance < F.col("_size") * rate).select("_key", F.greatest("_size", F.lit(1 / rate)).alias("weight")).toPandas()
    if drawn.empty:
        return np.empty(0, np.int64)
    drawn = drawn.sort_values("_key", ignore_index=True)
    share = drawn["weight"].cumsum() / drawn["weight"].sum()
    at = np.searchsorted(share.to_numpy(), np.arange(1, n_ranges) / n_ranges)
    return np.unique(drawn["_key"].to_numpy()[np.minimum(at, len(drawn) - 1)])


def sharded(rows: DataFrame, key: Column, size: Column, n_shards: int) -> DataFrame:
    """Add `shard` (0 to n_shards - 1) and `slot` (gapless from 0 in each shard) to every row.

    The rows are written once and read again, so give only the columns that are needed.  Rows with
    equal keys share a shard unless they fill more than a range.  Null keys are equal to each other.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    rows = stored(rows.select(*kept, F.xxhash64(key).alias("_key"), size.alias("_size"), F.monotonically_increasing_id().alias("_row")))
    n_rows, total = rows.agg(F.count("*"), F.sum("_size")).first()
    if not n_rows:
        return rows.select(*kept, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    n_ranges = min(max(RANGES_PER_SHARD * n_shards, n_rows // RANGE_ROWS), MOST_RANGES)
    bounds = rows.sparkSession.sparkContext.broadcast(splitters(rows, n_ranges, total))  # n_ranges keys at most

    @F.arrow_udf("int")
    def range_of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds.value, keys.to_numpy(), side="left").astype(np.int32))

    ranged = rows.withColumn("_range", range_of("_key"))
    full = ranged.groupBy("_range").agg(F.sum("_size").alias("size"), F.count("*").alias("n")).toPandas()
    parts = np.maximum(full["size"] * n_ranges // total, full["n"] * n_ranges // n_rows)
    split = rows.sparkSession.createDataFrame(
        pd.DataFrame({"_range": full["_range"], "_parts": np.maximum(1, parts)}), "_range int, _parts long")
    cell = ranged.join(F.broadcast(split), "_range").withColumn("_part", F.pmod(F.xxhash64("_row"), F.col("_parts")))
    cells = cell.groupBy("_range", "_part").agg(F.sum("_size").alias("size"), F.count("*").alias("n")).toPandas()
    cells = cells.sort_values(["_range", "_part"], ignore_index=True)
    middle = cells["size"].cumsum() - cells["size"] / 2
    cells["shard"] = np.minimum(middle * n_shards // total, n_shards - 1).astype("int32")
    cells["before"] = cells.groupby("shard")["n"].cumsum() - cells["n"]
    places = rows.sparkSession.createDataFrame(cells[["_range", "_part", "shard", "before"]], "_range int, _part long, shard int, before long")
    rank = F.row_number().over(Window.partitionBy("_range", "_part").orderBy("_key", "_row"))
    return (cell.withColumn("_rank", rank).join(F.broadcast(places), ["_range", "_part"])  # at most two cells a range
            .select(*kept, "shard", (F.col("before") + F.col("_rank") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document in eight shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = docs.select("doc_id", text_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.xxhash64("text").alias("text_key"))
    placed = sharded(rows, F.col("text_key"), F.col("size"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
