"""End-to-end loads over small landing trees written with PyArrow (all rows made up here)."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from landfall.config import INSERT, UPSERT, LoadConfig, TableSpec
from landfall.plans import load as LD
from landfall.plans import reports as RP
from landfall.plans.landing import Landing
from landfall.sources.discovery import list_entries

ALLOW = {"SALES": ["SALES_ID", "PRICE", "TS", "FLAG", "NOTE_TEXT"]}


def _write(root, rel, table):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


def _sales(ids, prices, ts=None, flags=None):
    cols = {"SALES_ID": pa.array(ids, pa.decimal128(18, 0)), "PRICE": pa.array(prices, pa.decimal128(12, 2))}
    if ts is not None:
        cols["TS"] = pa.array(ts, pa.timestamp("ns"))
    if flags is not None:
        cols["FLAG"] = pa.array(flags, pa.bool_())
    return pa.table(cols)


def _d(ids):
    return [None if i is None else Decimal(i) for i in ids]


def _config(root, target, **kw):
    settings = dict(root=root, target_location=target, allow_list=ALLOW, as_of=dt.date(2021, 10, 20),
                    days_back=3, namespace=f"n{abs(hash(target)) % 10**8}_",
                    tables={"SALES": TableSpec(key=("SALES_ID",), mode=INSERT)})
    settings.update(kw)
    return LoadConfig(**settings)


@pytest.fixture()
def tree(workdir):
    root = os.path.join(workdir, "tree")
    # Made-up deliveries: two in the window, one a day too old, and odd paths.
    _write(root, "x_20211016/retail/sales/a.parquet", _sales(_d([9]), [Decimal("1.00")]))
    _write(root, "export_US_f_20211017_50/retail/sales/a.parquet",
           _sales(_d([1, 2, 2, None]), [Decimal("1.00"), Decimal("2.00"), Decimal("2.50"), Decimal("9.99")],
                  ts=[1634428800123456789, -1, 0, None], flags=[True, False, None, True]))
    _write(root, "eu/x 20211018/retail/sales/a+b[1].parquet",
           _sales(_d([2, 3, None]), [Decimal("4.00"), Decimal("3.00"), Decimal("8.88")]))
    _write(root, "x_20211018/retail/sales/_hidden.parquet", _sales(_d([7]), [Decimal("7.00")]))
    _write(root, "x_20211018/retail/sales/B.PARQUET", _sales(_d([8]), [Decimal("8.00")]))
    _write(root, "x_20211018/retail/unknown/a.parquet", _sales(_d([5]), [Decimal("5.00")]))
    _write(root, "nodate/retail/sales/a.parquet", _sales(_d([6]), [Decimal("6.00")]))
    _write(root, "x_20211018/retail/sales/p=1/a.parquet", _sales(_d([6]), [Decimal("6.00")]))
    _write(root, "x_20211019/retail/sales/empty.parquet", _sales(_d([]), []))
    open(os.path.join(root, "x_20211019/retail/sales/zero.parquet"), "wb").close()
    return root


def test_paths_are_classified(spark, tree, workdir):
    land = Landing(spark, _config(tree, os.path.join(workdir, "t")))
    found = {r.file_path for r in RP.discover_files(land).collect()}
    assert "eu/x 20211018/retail/sales/a+b[1].parquet" in found
    assert "x_20211018/retail/sales/B.PARQUET" not in found
    assert not any("_hidden" in f for f in found)
    reasons = {r.file_path: r.reason for r in RP.invalid_files(land).collect()}
    assert reasons == {
        "x_20211018/retail/unknown/a.parquet": "unknown_table",
        "nodate/retail/sales/a.parquet": "no_date",
        "x_20211018/retail/sales/p=1/a.parquet": "no_date",
        "x_20211019/retail/sales/zero.parquet": "no_columns",
    }
    pending = [r.file_path for r in RP.pending_files(land).orderBy("load_order").collect()]
    assert pending == ["export_US_f_20211017_50/retail/sales/a.parquet",
                       "eu/x 20211018/retail/sales/a+b[1].parquet",
                       "x_20211019/retail/sales/empty.parquet"]
    hidden = {r.file_path: r.reason for r in RP.hidden_files(land).collect()}
    assert hidden["x_20211018/retail/sales/B.PARQUET"] == "suffix"
    assert hidden["x_20211018/retail/sales/_hidden.parquet"] == "hidden"


def test_insert_load_types_and_rerun(spark, tree, workdir):
    cfg = _config(tree, os.path.join(workdir, "t"))
    result = LD.incremental_load(spark, cfg)
    log = {r.FILE_PATH: int(r.RECORDS_IMPORTED) for r in result.log_rows.collect()}
    assert log == {"export_US_f_20211017_50/retail/sales/a.parquet": 4,
                   "eu/x 20211018/retail/sales/a+b[1].parquet": 3,
                   "x_20211019/retail/sales/empty.parquet": 0}
    table = LD.loaded_table(spark, cfg, "RETAIL", "SALES")
    rows = Counter((r.SALES_ID, r.PRICE) for r in table.collect())
    assert rows == Counter({(1, Decimal("1.00")): 1, (2, Decimal("2.00")): 1, (2, Decimal("2.50")): 1,
                            (3, Decimal("3.00")): 1, (None, Decimal("9.99")): 1, (None, Decimal("8.88")): 1})
    ts = {r.SALES_ID: (r.TS, r.FLAG) for r in table.where(F.col("SALES_ID").isin(1, 2)).collect()}
    assert ts[1] == (dt.datetime(2021, 10, 17, 0, 0, 0, 123456), "True")
    flags = sorted((str(r.TS), r.FLAG) for r in table.where(F.col("SALES_ID") == 2).collect())
    assert flags == [("1969-12-31 23:59:59.999999", "False"), ("1970-01-01 00:00:00", None)]

    again = LD.incremental_load(spark, cfg)
    assert again.log_rows.count() == 0
    assert LD.loaded_table(spark, cfg, "RETAIL", "SALES").count() == 6


def test_upsert_keeps_latest_row(spark, tree, workdir):
    cfg = _config(tree, os.path.join(workdir, "t"), tables={"SALES": TableSpec(key=("SALES_ID",), mode=UPSERT)})
    LD.incremental_load(spark, cfg)
    rows = Counter((r.SALES_ID, r.PRICE) for r in LD.loaded_table(spark, cfg, "RETAIL", "SALES").collect())
    assert rows == Counter({(1, Decimal("1.00")): 1, (2, Decimal("4.00")): 1, (3, Decimal("3.00")): 1,
                            (None, Decimal("9.99")): 1, (None, Decimal("8.88")): 1})


def test_restart_after_write_before_log_repeats_nothing(spark, tree, workdir):
    cfg = _config(tree, os.path.join(workdir, "t"))

    class Stop(RuntimeError):
        pass

    def stop(schema, table):
        raise Stop()

    with pytest.raises(Stop):
        LD.incremental_load(spark, cfg, after_write=stop)
    assert LD.loaded_table(spark, cfg, "RETAIL", "SALES").count() == 6
    result = LD.incremental_load(spark, cfg)
    assert result.log_rows.count() == 3
    assert LD.loaded_table(spark, cfg, "RETAIL", "SALES").count() == 6


def test_stop_while_publishing_loses_and_repeats_nothing(spark, tree, workdir, monkeypatch):
    cfg = _config(tree, os.path.join(workdir, "t"))
    write = LD.C.append

    def half(df, name):
        # A made-up stop: some rows lie in a folder that was never completed.
        df.limit(2).write.parquet(f"{LD.C.location(spark, name)}/_rows-stopped")
        raise RuntimeError("stopped")

    monkeypatch.setattr(LD.C, "append", half)
    with pytest.raises(RuntimeError):
        LD.incremental_load(spark, cfg)
    monkeypatch.setattr(LD.C, "append", write)
    result = LD.incremental_load(spark, cfg)
    assert result.log_rows.count() == 3
    assert LD.loaded_table(spark, cfg, "RETAIL", "SALES").count() == 6
    report = LD.run_report(spark, cfg, result.log_rows).collect()
    assert [(r.n_files, r.n_staged, r.n_inserted) for r in report] == [(3, 7, 6)]
    # A new session finds the same rows from the folders alone.
    spark.sql(f"DROP TABLE {LD.C.qualified(cfg.namespace, 'RETAIL', 'SALES')}")
    assert LD.incremental_load(spark, cfg).log_rows.count() == 0
    LD.C.register_or_create(spark, cfg.target_location, cfg.namespace, "RETAIL", "SALES", None, cfg.as_of)
    assert LD.loaded_table(spark, cfg, "RETAIL", "SALES").count() == 6


def test_latest_wins_restart_keeps_the_newer_row(spark, tree, workdir):
    cfg = _config(tree, os.path.join(workdir, "t"), tables={"SALES": TableSpec(key=("SALES_ID",), mode=UPSERT)})

    def stop(schema, table):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        LD.incremental_load(spark, cfg, after_write=stop)
    first = LD.incremental_load(spark, cfg)
    rows = Counter((r.SALES_ID, r.PRICE) for r in LD.loaded_table(spark, cfg, "RETAIL", "SALES").collect())
    assert rows == Counter({(1, Decimal("1.00")): 1, (2, Decimal("4.00")): 1, (3, Decimal("3.00")): 1,
                            (None, Decimal("9.99")): 1, (None, Decimal("8.88")): 1})
    _write(tree, "x_20211019/retail/sales/later.parquet", _sales(_d([3]), [Decimal("3.30")]))
    LD.incremental_load(spark, cfg)
    assert first.log_rows.count() == 3


def test_a_damaged_file_does_not_stop_the_load(spark, tree, workdir):
    with open(os.path.join(tree, "x_20211019/retail/sales/damaged.parquet"), "wb") as f:
        f.write(b"PAR1" + b"x" * 40 + b"PAR1")  # made-up damage
    result = LD.incremental_load(spark, _config(tree, os.path.join(workdir, "t")))
    assert result.log_rows.count() == 3
    assert "x_20211019/retail/sales/damaged.parquet" in {r.file_path for r in result.refused.collect()}


def test_long_text_is_quarantined_unless_native(spark, workdir):
    root = os.path.join(workdir, "tree")
    ok = pa.table({"SALES_ID": pa.array([Decimal(1)], pa.decimal128(18, 0)), "NOTE_TEXT": ["x" * 10000]})
    long = pa.table({"SALES_ID": pa.array([Decimal(2)], pa.decimal128(18, 0)), "NOTE_TEXT": ["y" * 10001]})
    _write(root, "x_20211018/retail/sales/ok.parquet", ok)
    _write(root, "x_20211018/retail/sales/long.parquet", long)
    cfg = _config(root, os.path.join(workdir, "t"))
    result = LD.incremental_load(spark, cfg)
    assert [r.FILE_PATH for r in result.log_rows.collect()] == ["x_20211018/retail/sales/ok.parquet"]
    flagged = result.quarantined.collect()
    assert [(r.file_path, r.column_name, r.max_length) for r in flagged] == [
        ("x_20211018/retail/sales/long.parquet", "NOTE_TEXT", 10001)]
    native = _config(root, os.path.join(workdir, "n"), native_types=True)
    LD.incremental_load(spark, native)
    assert LD.loaded_table(spark, native, "RETAIL", "SALES").count() == 2


def test_delivered_files_are_read_once_for_the_text_check_and_all_merges(spark, workdir):
    root = os.path.join(workdir, "tree")
    for schema, n in (("retail", 1), ("outlet", 2)):
        rows = pa.table({"SALES_ID": pa.array([Decimal(n)], pa.decimal128(18, 0)), "NOTE_TEXT": [schema]})
        _write(root, f"x_20211018/{schema}/sales/a.parquet", rows)
    landing = Landing(spark, _config(root, os.path.join(workdir, "t")))
    assert landing.quarantine.count() == 0
    os.truncate(os.path.join(root, "x_20211018/retail/sales/a.parquet"), 0)  # the rows are not read from here again
    target = landing.target_schema("SALES")
    assert [(r.DEST_SCHEMA, r.NOTE_TEXT) for r in landing.staged("SALES", target, "RETAIL").collect()] == [("RETAIL", "retail")]
    assert [(r.DEST_SCHEMA, r.NOTE_TEXT) for r in landing.staged("SALES", target, "OUTLET").collect()] == [("OUTLET", "outlet")]


def test_layouts_align_by_name_and_widen(spark, workdir):
    root = os.path.join(workdir, "tree")
    first = pa.table({"SALES_ID": pa.array([1], pa.int64()), "PRICE": pa.array([1.005], pa.float64())})
    later = pa.table({"PRICE": pa.array([2.5], pa.float64()), "SALES_ID": pa.array([2], pa.int32())})
    _write(root, "x_20211017/retail/sales/a.parquet", first)
    _write(root, "x_20211018/retail/sales/b.parquet", later)
    cfg = _config(root, os.path.join(workdir, "t"), tables={
        "SALES": TableSpec(key=("SALES_ID",), column_types={"SALES_ID": "decimal(18,0)", "PRICE": "decimal(12,2)"})})
    LD.incremental_load(spark, cfg)
    rows = sorted((int(r.SALES_ID), r.PRICE) for r in LD.loaded_table(spark, cfg, "RETAIL", "SALES").collect())
    assert rows == [(1, Decimal("1.01")), (2, Decimal("2.50"))]


def test_nested_unsigned_and_zoned_columns(spark, workdir):
    root = os.path.join(workdir, "tree")
    moment = 1_634_428_800_123_456_789
    _write(root, "x_20211018/retail/sales/a.parquet", pa.table({
        "SALES_ID": pa.array([1], pa.uint32()),
        "TAGS": pa.array([["a", None]], pa.list_(pa.string())),
        "PLACE": pa.array([{"x": 1, "y": [Decimal("2.50")]}], pa.struct([("x", pa.uint8()), ("y", pa.list_(pa.decimal128(5, 2)))])),
        "COUNTS": pa.array([[("k", 3)]], pa.map_(pa.string(), pa.int64())),
        "TS": pa.array([moment], pa.timestamp("ns", "UTC"))}))
    allow = {"SALES": ["SALES_ID", "TAGS", "PLACE", "COUNTS", "TS"]}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            cfg = _config(root, os.path.join(workdir, other.replace("/", "_")), allow_list=allow)
            LD.incremental_load(spark, cfg)
            row = LD.loaded_table(spark, cfg, "RETAIL", "SALES").withColumn("TS", F.unix_micros("TS")).first()
            assert (row.SALES_ID, row.TAGS, row.COUNTS, row.TS) == (1, ["a", None], {"k": 3}, moment // 1000)
            assert (row.PLACE.x, row.PLACE.y) == (1, [Decimal("2.50")])
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_one_top_level_folder_is_walked_by_several_tasks(spark, workdir):
    root = os.path.join(workdir, "tree")
    names = {f"archive/eu/x_202110{d:02d}/retail/sales/a.parquet" for d in range(1, 29)} | {"top.parquet", "archive/b.parquet"}
    for name in names:
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        open(os.path.join(root, name), "wb").close()
    found = list_entries(spark, root).select("file_path", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.file_path for r in found) == sorted(names)
    assert len({r.task for r in found}) > 1
    assert list_entries(spark, os.path.join(workdir, "missing")).count() == 0


def test_unknown_file_systems_are_refused_at_once(spark):
    with pytest.raises(ValueError, match="cannot list"):
        list_entries(spark, "ftp://host/landing")


def test_staged_rows_of_all_schemas_are_those_that_a_load_copied(spark, tree, workdir):
    outlet = "x_20211018/outlet/sales/a.parquet"
    _write(tree, outlet, _sales(_d([4]), [Decimal("4.00")]))
    result = LD.incremental_load(spark, _config(tree, os.path.join(workdir, "t")))
    _write(tree, outlet, _sales(_d([5]), [Decimal("5.00")]))
    rows = result.landing.staged("SALES", result.landing.target_schema("SALES")).select("DEST_SCHEMA", "SALES_ID").collect()
    assert Counter(map(tuple, rows)) == Counter([*[("RETAIL", i) for i in _d([1, 2, 2, None, 2, 3, None])], ("OUTLET", Decimal(4))])
