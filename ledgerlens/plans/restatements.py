"""Current tables that absorb late restatements, and exactly-once batch appends.

Extracts carry late restatements: a row for an earlier period with the same
keys, new figures and a later `extracted_at`. `merge_restatements` keeps a
current table per extract holding only the latest version of each business
key. `append_extract_batch` loads one arrival window of rows into a growing
cleaned table so that rerunning a window never adds its rows twice.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.versions import latest_versions
from ledgerlens.plans.concurrent import run_all
from ledgerlens.plans.tables import table_store
from ledgerlens.schemas import BUSINESS_KEYS, EXTRACT_NAMES
from ledgerlens.sources.extracts import Extracts
from ledgerlens.sources.store import TableStore, partition_folder


def upsert_latest(tables: TableStore, name: str, arrivals: DataFrame, keys: Sequence[str]) -> None:
    """Merges rows into a year-partitioned current table, keeping the latest version per key.

    Only the years that arrive are read and written anew, and the table changes
    in one step. Merging the same rows again changes nothing, so a repeated batch
    or a rerun after a stop gives the same table.
    """
    tables.create_if_absent(name, arrivals.schema)
    # One row per year: bounded by the calendar.
    years = {partition_folder("year", row[0]) for row in arrivals.select("year").distinct().collect()}
    if not years:
        return
    parts = tables.current(name).parts
    touched = [p for p in parts if p.rsplit("/", 1)[-1] in years]
    rows = tables.read_parts(name, arrivals.schema, touched).unionByName(arrivals) if touched else arrivals
    tables.replace_partitions(latest_versions(rows, keys), name, "year", [p for p in parts if p not in touched])


def merge_restatements(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Upserts every extract into its current table; returns current map_transaction.

    Idempotent and order-free: merging the same rows again, or rows older
    than a key's kept version, changes nothing. Each table is replaced
    atomically, so a rerun after a stop leaves the same tables.
    """
    tables = table_store(spark, source, store)
    extracts = Extracts(spark, source)
    arrivals = {name: extracts.clean(name) for name in EXTRACT_NAMES}  # all resolve before any write

    run_all([lambda n=name: upsert_latest(tables, f"current_{n}", arrivals[n], BUSINESS_KEYS[n])
             for name in EXTRACT_NAMES])
    return tables.read("current_map_transaction")


# Open ends of an arrival window, as epoch microseconds: the years 1 and 9999.
_MIN_MICROS = -62_135_596_800_000_000
_MAX_MICROS = 253_402_300_799_999_999


def _micros(ts: datetime | str | None, default: int) -> int:
    if ts is None:
        return default
    if isinstance(ts, str):
        ts = datetime.fromisoformat(ts)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return (ts - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def uncovered(lo: int, hi: int, covered: Sequence[Sequence[int]]) -> list[tuple[int, int]]:
    """The parts of [lo, hi) outside the sorted, disjoint intervals of `covered`."""
    gaps = []
    for start, end in covered:
        if lo < min(start, hi):
            gaps.append((lo, min(start, hi)))
        lo = max(lo, end)
    if lo < hi:
        gaps.append((lo, hi))
    return gaps


def merged_intervals(intervals: Iterable[Sequence[int]]) -> list[list[int]]:
    """The same points as sorted, disjoint intervals; adjacent ones become one."""
    out: list[list[int]] = []
    for start, end in sorted(map(tuple, intervals)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


def append_extract_batch(spark: SparkSession, source: str, start: datetime | str | None = None,
                         end: datetime | str | None = None, store: str | None = None,
                         table: str = "map_transaction") -> DataFrame:
    """Appends the cleaned rows with start <= extracted_at < end; returns the table.

    The table's marker records which stretches of arrival time it holds, in the
    same commit that adds the rows. A window appends only what is not yet held,
    so a rerun changes nothing, a stop before the commit loses nothing, and
    overlapping windows never double a row. The table is created with the declared
    schema when absent. An open end (None) is unbounded.
    """
    lo, hi = _micros(start, _MIN_MICROS), _micros(end, _MAX_MICROS)
    if lo >= hi:
        raise ValueError("an arrival window needs start < end")
    tables, name = table_store(spark, source, store), f"arrivals_{table}"
    rows = Extracts(spark, source).clean(table)
    tables.create_if_absent(name, rows.schema)
    covered = json.loads(tables.current(name).note or "[]")
    gaps = uncovered(lo, hi, covered)
    if gaps:
        arrived = F.col("extracted_at")
        wanted = [(arrived >= F.timestamp_micros(F.lit(a))) & (arrived < F.timestamp_micros(F.lit(b))) for a, b in gaps]
        tables.append(rows.where(reduce(or_, wanted)), name, json.dumps(merged_intervals([*covered, *gaps])))
    return tables.read(name)
