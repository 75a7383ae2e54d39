"""Erasure of loyalty cards from small loaded targets; all cards and deliveries are made up here."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from landfall.config import UPSERT, TableSpec
from landfall.plans import erasure as ER
from landfall.plans import load as LD
from test_load import _config, _d, _sales, _write

COLUMNS = ["SALES_ID", "PRICE", "SALES_DATE", "CARD"]
OLD, RECENT, NEW = dt.date(2021, 1, 5), dt.date(2021, 9, 1), dt.date(2021, 10, 18)


def _deliver(cfg, path, rows):
    ids, dates, cards = zip(*rows)
    table = _sales(_d(ids), [Decimal(1)] * len(ids)).append_column("SALES_DATE", pa.array(dates, pa.date32()))
    _write(cfg.root, path, table.append_column("CARD", pa.array(_d(cards), pa.decimal128(18, 0))))


def _rows(spark, cfg):
    return Counter((s, r.SALES_ID and int(r.SALES_ID), r.SALES_DATE, r.CARD and int(r.CARD))
                   for s in ("RETAIL", "OUTLET") for r in LD.loaded_table(spark, cfg, s, "SALES").collect())


def _cards_on_storage(folder):
    files = [f for f in glob.glob(f"{folder}/**/*.parquet", recursive=True) if "CARD" in pq.read_schema(f).names]
    assert files
    return {int(c) for f in files for c in pq.ParquetFile(f).read(["CARD"])["CARD"].to_pylist() if c is not None}


def test_lapsed_cards_vanish_and_stay_away_until_used_again(spark, workdir):
    spec = TableSpec(key=("SALES_ID",), mode=UPSERT, erasable={"CARD": "SALES_DATE"})
    cfg = _config(os.path.join(workdir, "tree"), os.path.join(workdir, "t"), allow_list={"SALES": COLUMNS}, tables={"SALES": spec},
                  erasure_secret="made-up test key")
    # card 70 lapsed, 71 is in use in the other schema, 72 has no date at all, 73 is known only from a null-key row
    _deliver(cfg, "x_20211017/retail/sales/a.parquet", [(1, OLD, 70), (2, OLD, 71), (3, None, 72), (4, OLD, None), (None, OLD, 73)])
    _deliver(cfg, "x_20211017/outlet/sales/a.parquet", [(1, RECENT, 71), (2, OLD, 70)])
    LD.incremental_load(spark, cfg).release()
    assert ER.erase_lapsed(spark, replace(cfg, as_of=dt.date(2021, 10, 10)), ["RETAIL", "OUTLET"], "SALES", "CARD", dt.date(2021, 6, 1)) == []
    assert _rows(spark, cfg) == Counter([("RETAIL", 1, OLD, None), ("RETAIL", 2, OLD, 71), ("RETAIL", 3, None, None), ("RETAIL", 4, OLD, None),
                                         ("RETAIL", None, OLD, None), ("OUTLET", 1, RECENT, 71), ("OUTLET", 2, OLD, None)])
    assert _cards_on_storage(cfg.target_location) == {71}

    # old receipts come again, and one erased card is used again
    _deliver(cfg, "x_20211018/retail/sales/b.parquet", [(1, OLD, 70), (5, None, 72), (6, NEW, 73), (None, OLD, 70), (7, OLD, 74)])
    LD.incremental_load(spark, cfg).release()
    now = _rows(spark, cfg)
    assert {k: v for k, v in now.items() if k[0] == "RETAIL"} == Counter([
        ("RETAIL", 1, OLD, None), ("RETAIL", 2, OLD, 71), ("RETAIL", 3, None, None), ("RETAIL", 4, OLD, None), ("RETAIL", None, OLD, None),
        ("RETAIL", None, OLD, None), ("RETAIL", 5, None, None), ("RETAIL", 6, NEW, 73), ("RETAIL", 7, OLD, 74)])
    assert _cards_on_storage(cfg.target_location) == {71, 73, 74}


def test_erasure_needs_its_settings(spark, workdir):
    cfg = _config(os.path.join(workdir, "tree"), os.path.join(workdir, "t"))
    with pytest.raises(ValueError, match="erasable"):
        ER.erase_lapsed(spark, cfg, ["RETAIL"], "SALES", "CARD", OLD)
