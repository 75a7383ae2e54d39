"""Collapse logged chat snapshots and render what remains.

A chat that is logged after every turn leaves many records, each the beginning of the next.  The
hash of a record's first turns is rolled on turn by turn; a record whose whole hash is such a
beginning of a longer record is dropped, and of equal records the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Turns that are hashed and rendered as one row; longer conversations go on in further parts.
PART_TURNS = 1000
TURN = ("<|im_start|>", "\n", "<|im_end|>\n")


def _turn_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "turn", F.col("role").isNull(), "role", F.col("text").isNull(), "text")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that are no beginning of a longer one, one for each distinct content.

    Takes conv_id, turn, role and text.  Repeated rows count once; different rows of one turn number
    belong to that turn together.  Rows without conv_id belong to no conversation.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.coalesce("turn", F.lit(-1)).alias("turn"), _turn_hash(1).alias("a"), _turn_hash(2).alias("b")).distinct()
    by_turn = rows.groupBy("conv_id", "turn").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    by_turn = by_turn.withColumn("part", F.floor(F.col("turn") / PART_TURNS))
    # the turn numbers are in the hashes, so combining them by xor keeps their order
    parts = by_turn.groupBy("conv_id", "part").agg(F.bit_xor("a").alias("pa"), F.bit_xor("b").alias("pb"), F.max("turn").alias("last"))
    whole, so_far = Window.partitionBy("conv_id"), Window.partitionBy("conv_id").orderBy("part")
    parts = parts.select("conv_id", "part", F.max("last").over(whole).alias("last"), *[
        F.bit_xor(c).over(so_far).bitwiseXOR(F.col(c)).alias(c) for c in ("pa", "pb")])
    roll = Window.partitionBy("conv_id", "part").orderBy("turn")
    prefixes = by_turn.select("conv_id", "part", "turn", F.bit_xor("a").over(roll).alias("a"), F.bit_xor("b").over(roll).alias("b")).join(
        parts, ["conv_id", "part"]).select("conv_id", "turn", "last", F.col("a").bitwiseXOR(F.col("pa")).alias("a"), F.col("b").bitwiseXOR(F.col("pb")).alias("b"))
    complete = prefixes.where("turn = last").groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    begun = prefixes.where("turn < last").select("a", "b").distinct()
    return complete.join(begun, ["a", "b"], "left_anti").select("conv_id", "n_copies")


def rendered(turns: DataFrame, turn_format: tuple[str, str, str] = TURN) -> DataFrame:
    """Each maximal conversation as training text: conv_id, part, n_turns, n_copies, text.

    Every turn is its role and text between markers.  Markers in a role or text are broken up by a space, so
    that neither can end its own turn.  A null role is 'unknown', a null text empty.  Other columns are ignored,
    and an empty log gives no rows.
    """
    begin, between, end = turn_format

    def harmless(words: Column) -> Column:
        for mark in ("<|", begin.strip(), end.strip()):
            if len(mark) > 1:
                words = F.replace(words, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}"))
        return words

    said = F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), harmless(F.coalesce("role", F.lit("unknown"))).alias("role"),
                    harmless(F.coalesce("text", F.lit(""))).alias("text"))
    kept = turns.select("conv_id", "turn", "role", "text").join(maximal_conversations(turns), "conv_id")
    grouped = kept.withColumn("said", said).groupBy("conv_id", F.floor(F.greatest(F.col("said.turn"), F.lit(0)) / PART_TURNS).alias("part"), "n_copies").agg(
        F.array_sort(F.collect_set("said")).alias("said"))
    text = F.array_join(F.transform("said", lambda t: F.concat(F.lit(begin), t.role, F.lit(between), t.text, F.lit(end))), "")
    return grouped.select("conv_id", F.col("part").cast("int").alias("part"), F.size("said").alias("n_turns"), "n_copies", text.alias("text"))


def rendered_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """Every maximal conversation of the log as training text."""
    return rendered(spark.read.parquet(f"{tables}/conversations.parquet"))
