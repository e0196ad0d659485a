"""Accepted and rejected rows, and releases taken in at once or one by one."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import releases, restatements
from ledgerlens.plans.tables import table_store
from ledgerlens.schemas import EXTRACT_NAMES, EXTRACT_SCHEMAS
from ledgerlens.sources.extracts import Extracts
from ledgerlens.sources.store import TableStore
from tests.compare import rows_of


def test_first_reason_counts(spark):
    nan, inf, at = float("nan"), float("inf"), None
    # Rows made up for this test.
    rows = [("goa", 2020, 1, "x", 5, 0.5), ("goa", 2020, 1, "x", 5, 0.5), ("goa", 2020, 1, "x", 5, 0.5), (" ", 2020, 9, "x", 5, 0.5), ("goa", None, 1, "x", 5, 0.5),
            ("goa", 2020, 5, "x", None, 0.5), ("goa", 2020, 1, "x", -5, nan), ("goa", 2020, 1, "x", -5, 0.5), ("goa", 2020, 1, "x", 5, inf), ("goa", 2020, 1, "x", 5, 1.5)]
    good, bad = releases.checked_rows(spark.createDataFrame([(*r, at) for r in rows], EXTRACT_SCHEMAS["aggregated_user"]), "aggregated_user")
    assert good.count() == 1
    assert Counter(r.reason for r in bad.collect()) == {
        "repeat": 2, "missing key": 2, "invalid period": 1, "missing measure": 1, "invalid measure": 3}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_no_row_is_lost(spark, request, folder, tmp_path):
    source, store = request.getfixturevalue(folder), str(tmp_path)
    rejected = releases.quarantine_extract_rows(spark, source, store)
    sizes = {r.table_name: r["count"] for r in rejected.groupBy("table_name").count().collect()}
    tables = table_store(spark, source, store)
    for name in EXTRACT_NAMES:
        raw, accepted = Extracts(spark, source).raw(name), tables.read(f"accepted_{name}")
        assert accepted.count() + sizes.get(name, 0) == raw.count()
        assert accepted.exceptAll(raw).isEmpty() and accepted.distinct().count() == accepted.count()


def test_releases_at_once_or_one_by_one(spark, sf0001, tmp_path):
    once, steps = str(tmp_path / "once"), str(tmp_path / "steps")
    report = rows_of(releases.quarterly_release(spark, sf0001, store=once))
    for day in (date(2020, 1, 1), date(2022, 7, 1), None, None):
        stepwise = releases.quarterly_release(spark, sf0001, day, store=steps)
    assert rows_of(stepwise) == report

    def tables(store: str) -> TableStore:
        return TableStore(spark, f"{releases.source_store(spark, sf0001, store)}/releases")

    for name in EXTRACT_NAMES:
        a, b = (tables(s).read(f"current_{name}") for s in (once, steps))
        assert rows_of(a) == rows_of(b)
        assert a.count() == max(r[6] for r in report if r[0] == name)
    assert rows_of(tables(once).read("district_transactions")) == rows_of(tables(steps).read("district_transactions"))
    merged = restatements.merge_restatements(spark, sf0001, store=str(tmp_path / "merged"))
    known = tables(once).read("current_map_transaction")
    assert known.join(merged, ["states", "district", "year", "quarter"], "left_anti").isEmpty()
    assert sum(r[3] for r in report) == tables(once).read("release_rejects").where(F.col("reason").isNotNull()).count()
