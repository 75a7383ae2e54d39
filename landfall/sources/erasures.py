"""The list of erased values, which keeps them erased when old rows are delivered again.

The list holds keyed digests, so that it does not itself keep what was to be erased: without the secret, a card number
can't be found by trying all numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.config import LoadConfig
from landfall.sources import catalog as C
from landfall.sources.load_log import split_log_table

TABLE = "ERASED_VALUES"
SCHEMA = T.StructType([*[T.StructField(c, T.StringType()) for c in ("DEST_TABLE", "COLUMN_NAME", "DIGEST")], T.StructField("ERASED_ON", T.DateType())])


def digest(config: LoadConfig, column: str) -> Column:
    """Digest of a value's text under the configured secret, null for null."""
    inner = F.sha2(F.concat(F.lit(f"{config.erasure_secret}\0"), F.col(C.quote(column)).cast("string")), 256)
    return F.sha2(F.concat(F.lit(f"{config.erasure_secret}\1"), inner), 256)


def _name(config: LoadConfig) -> tuple[str, str]:
    schema = split_log_table(config.log_table)[0]
    return schema, C.qualified(config.namespace, schema, TABLE)


def add_erased(spark: SparkSession, config: LoadConfig, dest_table: str, column: str, digests: DataFrame) -> None:
    """Put digests (column ``DIGEST``) on the list, as erased on the run date."""
    schema, name = _name(config)
    C.register_or_create(spark, config.target_location, config.namespace, schema, TABLE, SCHEMA, config.as_of)
    C.append(digests.select(F.lit(dest_table).alias("DEST_TABLE"), F.lit(column).alias("COLUMN_NAME"), "DIGEST",
                            F.lit(config.as_of).alias("ERASED_ON")), name)


def without_erased(rows: DataFrame, config: LoadConfig, dest_table: str) -> DataFrame:
    """Rows of a table with its erased values set to null; all else stays, row for row.

    A value is erased from rows dated before the day of its erasure, and from rows without a date.  Later rows keep
    it, as it is in use again.
    """
    spark = rows.sparkSession
    schema, name = _name(config)
    erasable = {c: d for c, d in config.spec(dest_table).erasable.items() if c in rows.columns}
    if not erasable or not C.table_exists(spark, config.namespace, schema, TABLE):
        return rows
    for column, date in erasable.items():
        erased = spark.table(name).where((F.col("DEST_TABLE") == dest_table) & (F.col("COLUMN_NAME") == column)).groupBy(
            F.col("DIGEST").alias("_erased")).agg(F.max("ERASED_ON").alias("_erased_on"))
        day = F.col(C.quote(date)) if date in rows.columns else F.lit(None).cast("date")
        old = F.col("_erased_on").isNotNull() & F.coalesce(day < F.col("_erased_on"), F.lit(True))
        value = F.col(C.quote(column))
        # Rows without a value need no look-up, and would all meet in one task of the join.
        found = rows.where(value.isNotNull()).withColumn("_digest", digest(config, column)).join(
            erased, F.col("_digest") == F.col("_erased"), "left").withColumn(column, F.when(~old, value))
        rows = found.select(*[C.quote(c) for c in rows.columns]).unionByName(rows.where(value.isNull()))
    return rows
