"""Scans of many small files."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from landfall.config import LoadConfig
from landfall.plans.landing import Landing
from landfall.sources import scan
from landfall.sources.scan import Layout, scan_layout

LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def test_many_files_are_looked_up_by_a_few_tasks(spark, tmp_path):
    most = 4 * spark.sparkContext.defaultParallelism
    before = spark.conf.get(LISTING)
    files = tuple(f"{i}.parquet" for i in range(most + 30))
    for i, name in enumerate(files):
        pq.write_table(pa.table({"n": [i]}), tmp_path / name)
    spark.sparkContext.setJobGroup("look up", "look up")
    try:
        rows = scan_layout(spark, str(tmp_path), Layout((("n", "int64"),), files), T.StructType([T.StructField("n", T.LongType())]))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    tasks = [status.getStageInfo(s).numTasks for j in status.getJobIdsForGroup("look up") for s in status.getJobInfo(j).stageIds]
    assert tasks and max(tasks) <= most
    assert sorted(r["n"] for r in rows.collect()) == [*range(len(files))]
    assert spark.conf.get(LISTING) == before


@pytest.fixture
def deliveries(spark, tmp_path):
    """Three deliveries of a table whose columns differ in order, type and presence."""
    at = pa.array([dt.datetime(2026, 3, 1, 12, 30), None], pa.timestamp("ns"))
    tables = {
        "20260301": pa.table({"ID": pa.array([1, 2], pa.uint64()), "PRICE": pa.array([Decimal("1.25"), None], pa.decimal128(9, 2)), "AT": at, "note": ["x", "y"]}),
        "20260302": pa.table({"AT": at.cast(pa.timestamp("us")), "PRICE": [2.5, 3.0], "ID": pa.array([3, 4], pa.int32()), "TAGS": [["a", None], []]}),
        "20260303": pa.table({"TAGS": [["b"]] * 3, "OPEN": [True, False, None]}),
    }
    for day, table in tables.items():
        folder = tmp_path / "tree" / f"full_{day}_01" / "shop" / "sales"
        folder.mkdir(parents=True)
        pq.write_table(table, folder / "part [1]+ä.parquet", row_group_size=2)
    return Landing(spark, LoadConfig(str(tmp_path / "tree"), str(tmp_path / "targets"), {"SALES": ["ID", "PRICE", "AT", "OPEN", "TAGS"]}, dt.date(2026, 4, 1)))


TARGET = T.StructType([
    T.StructField("ID", T.DecimalType(20, 0)), T.StructField("PRICE", T.DecimalType(9, 2)), T.StructField("AT", T.TimestampNTZType()),
    T.StructField("OPEN", T.StringType()), T.StructField("TAGS", T.ArrayType(T.StringType()))])


@pytest.mark.parametrize("large_file", [scan.LARGE_FILE, 0])
def test_files_of_any_size_give_the_same_rows(deliveries, monkeypatch, large_file):
    monkeypatch.setattr(scan, "LARGE_FILE", large_file)
    rows = deliveries.raw_stage("SALES", TARGET).orderBy("vintage", "row_index").collect()
    noon = dt.datetime(2026, 3, 1, 12, 30)
    assert [(r["vintage"].day, r["row_index"], *r[len(scan.STAGING_COLUMNS):]) for r in rows] == [
        (1, 0, 1, Decimal("1.25"), noon, None, None), (1, 1, 2, None, None, None, None),
        (2, 0, 3, Decimal("2.50"), noon, None, ["a", None]), (2, 1, 4, Decimal("3.00"), None, None, []),
        (3, 0, None, None, None, "True", ["b"]), (3, 1, None, None, None, "False", ["b"]), (3, 2, None, None, None, None, ["b"])]
    assert {r["DEST_SCHEMA"] for r in rows} == {"SHOP"}
    facts = {r["file_path"]: r["file_id"] for r in deliveries.facts.collect()}
    assert {r["file_path"]: r["file_id"] for r in rows} == facts


def test_names_of_small_files_stay_off_the_driver(deliveries):
    read = deliveries.raw_stage("SALES", TARGET).inputFiles()
    assert not [f for f in read if "/shop/sales/" in f]


def test_rows_are_counted_without_stored_columns(deliveries):
    absent = T.StructType([T.StructField("OTHER", T.StringType())])
    assert deliveries.raw_stage("SALES", absent).where("OTHER is null").count() == 7
