"""Changes that runs made to small targets; all deliveries are made up here."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest

from landfall.config import INSERT, TableSpec
from landfall.plans import load as LD
from landfall.plans.landing import Landing
from landfall.sources import catalog as C
from test_load import _config, _d, _sales, _write


def _rows(spark, cfg):
    return Counter((r.SALES_ID, r.PRICE) for r in LD.loaded_table(spark, cfg, "RETAIL", "SALES").collect())


def _prices(*values):
    return [Decimal(v) for v in values]


DELIVERIES = {
    "x_20211017/retail/sales/a.parquet": ([1, 2], _prices("1.00", "2.00")),
    "x_20211018/retail/sales/bad.parquet": ([2, 3, 3, 4, None], _prices("9.00", "3.00", "3.50", "4.00", "7.77")),
    "x_20211018/retail/sales/bad2.parquet": ([3, 5], _prices("3.90", "5.00")),
    "x_20211019/retail/sales/late.parquet": ([3, 3, 3, 1, None], _prices("3.10", "3.20", "3.30", "1.10", "8.88")),
    "x_20211020/retail/sales/later.parquet": ([5, 3], _prices("5.50", "3.40")),
}


def _tree(root, skip=""):
    for path, (ids, prices) in DELIVERIES.items():
        if not skip or skip not in path:
            _write(root, path, _sales(_d(ids), prices))
    return root


def test_created_tables_have_exactly_their_defined_columns(spark, workdir):
    cfg = _config(_tree(os.path.join(workdir, "tree")), os.path.join(workdir, "t"), tables={"SALES": TableSpec(mode=INSERT)})
    made = LD.provision_tables(Landing(spark, cfg)).orderBy("ordinal").collect()
    assert [(r.DEST_SCHEMA, r.DEST_TABLE, r.ordinal, r.column_name, r.declared_type) for r in made] == [
        ("RETAIL", "SALES", 1, "SALES_ID", "DECIMAL(18, 0)"), ("RETAIL", "SALES", 2, "PRICE", "DECIMAL(12, 2)")]
    table = spark.table(C.qualified(cfg.namespace, "RETAIL", "SALES"))
    assert table.columns == ["SALES_ID", "PRICE"] and table.count() == 0
    assert LD.provision_tables(Landing(spark, cfg)).count() == 0
