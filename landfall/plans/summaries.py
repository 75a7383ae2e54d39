"""A stored summary of revenue per store and day that follows a latest-wins sales table.

The summary table only ever grows by what changed: each refresh adds one row for every store and day whose receipts
changed, holding the differences.  `daily_revenue` adds them up.  Every row names the version of the sales table that it
leads to, so a refresh that was left out or stopped is noticed, and the next one compares the whole table instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.config import LoadConfig
from landfall.operators.retail import market_daily_revenue
from landfall.plans import history as H
from landfall.plans.load import LoadResult, loaded_table
from landfall.sources import catalog as C

GROUP = ["DEST_SCHEMA", "MARKET_ID", "SALES_DATE"]
MEASURES = {"n_receipts": "bigint", "revenue": "decimal(22,2)", "n_loyalty": "bigint"}


def _totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*GROUP).agg(*[F.sum(m).cast(t).alias(m) for m, t in MEASURES.items()])


def _difference(after: DataFrame, before: DataFrame) -> DataFrame:
    """What turns one summary into the other; groups without a difference are left out."""
    minus = before.select(*GROUP, *[(-F.col(m)).cast(t).alias(m) for m, t in MEASURES.items()])
    return _totals(after.select(*GROUP, *MEASURES).unionByName(minus)).where(" OR ".join(f"{m} <> 0" for m in MEASURES))


def daily_revenue(spark: SparkSession, config: LoadConfig, dest_schema: str, summary: str = "DAILY_REVENUE") -> DataFrame:
    """The stored summary of one schema, as `market_daily_revenue` would compute it."""
    return _totals(loaded_table(spark, config, dest_schema, summary)).where("n_receipts > 0")


def refresh_daily_revenue(spark: SparkSession, config: LoadConfig, result: LoadResult, dest_table: str = "SALES",
                          summary: str = "DAILY_REVENUE") -> DataFrame:
    """Bring the summaries in step with the sales tables after a latest-wins run; the first refresh fills them.

    Output, per store and day whose summary is new, gone or changed: the old and the new ``receipts``, ``revenue`` and
    ``loyalty``, null where there is no summary row.
    """
    changes = None
    out = None
    for o in result.outcomes:
        if o.dest_table != dest_table:
            continue
        sales = C.qualified(config.namespace, o.dest_schema, dest_table)
        fields = {f.name: f.dataType for f in spark.table(sales).schema.fields}
        C.register_or_create(spark, config.target_location, config.namespace, o.dest_schema, summary, T.StructType([
            *[T.StructField(c, fields[c]) for c in GROUP[1:]], *[T.StructField(m, T._parse_datatype_string(t)) for m, t in MEASURES.items()],
            T.StructField("of_version", T.StringType())]), config.as_of)
        name = C.qualified(config.namespace, o.dest_schema, summary)
        version = lambda path: path and path.rstrip("/").rpartition("/")[2]
        now, last = version(C.location(spark, sales)), spark.table(name).agg(F.max("of_version")).first()[0]
        stored = daily_revenue(spark, config, o.dest_schema, summary)
        if last == now:
            continue
        if last is not None and last == version(o.replaced):
            changes = H.run_changes(spark, config, result, dest_table) if changes is None else changes
            mine = changes.where(F.col("DEST_SCHEMA") == o.dest_schema)
            side = lambda s: market_daily_revenue(mine.where(F.col(s).isNotNull()).select(
                "DEST_SCHEMA", "SALES_ID", *[f"{s}.{c}" for c in ("MARKET_ID", "SALES_DATE", "PRICE", "LOYALTY_ID")]))
            differing = _difference(side("after"), side("before"))
        else:
            differing = _difference(market_daily_revenue(loaded_table(spark, config, o.dest_schema, dest_table)), stored)
        differing = result.landing.stable(differing)
        report = result.landing.stable(_old_and_new(stored, differing))
        # one row without counts marks the version even if nothing changed
        mark = spark.range(1).select(*[F.lit(0 if f.name in MEASURES else None).cast(f.dataType).alias(f.name) for f in differing.schema.fields])
        C.append(differing.unionByName(mark).withColumn("of_version", F.lit(now)), name)
        out = report if out is None else out.unionByName(report)
    if out is None:
        kinds = {"receipts": "bigint", "revenue": "decimal(22,2)", "loyalty": "bigint"}
        return spark.createDataFrame([], "DEST_SCHEMA string, MARKET_ID decimal(9,0), SALES_DATE date, " + ", ".join(
            f"{when}_{m} {t}" for m, t in kinds.items() for when in ("old", "new")))
    return out


def _old_and_new(stored: DataFrame, differing: DataFrame) -> DataFrame:
    """Summary rows before and after the differences are added, for the groups that have any."""
    none = lambda side: [F.lit(0).cast(t).alias(f"{side}_{m}") for m, t in MEASURES.items()]
    some = lambda side: [F.col(m).alias(f"{side}_{m}") for m in MEASURES]
    both = stored.select(*GROUP, *some("old"), *none("add"), F.lit(False).alias("changed")).unionByName(
        differing.select(*GROUP, *none("old"), *some("add"), F.lit(True).alias("changed")))
    sums = both.groupBy(*GROUP).agg(F.max("changed").alias("changed"), *[F.sum(f"{s}_{m}").alias(f"{s}_{m}") for s in ("old", "add") for m in MEASURES]).where("changed")
    columns = []
    for m, t in MEASURES.items():
        new = lambda x: F.col(f"old_{x}") + F.col(f"add_{x}")
        columns += [F.when(F.col("old_n_receipts") > 0, F.col(f"old_{m}")).cast(t).alias(f"old_{m.removeprefix('n_')}"),
                    F.when(new("n_receipts") > 0, new(m)).cast(t).alias(f"new_{m.removeprefix('n_')}")]
    return sums.select(*GROUP, *columns)
