"""Streams over arrival files: stopping and restarting gives the one-run result."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

import pyarrow.parquet as pq

from ledgerlens.plans import restatements
from ledgerlens.streaming import jobs
from ledgerlens.streaming.jobs_sql import NATIONAL_QUARTERLY_ALL_ROWS_SQL
from tests.compare import assert_same, duck, rows_of


def land(source: str, name: str, pieces: int) -> tuple[str, list]:
    """Splits an extract into arrival files ordered by extracted_at; returns the folder and the files."""
    table = pq.read_table(Path(source) / f"{name}.parquet").sort_by("extracted_at")
    folder = tempfile.mkdtemp(prefix="landing-")
    parts = []
    step = -(-table.num_rows // pieces)
    for i in range(pieces):
        parts.append(table.slice(i * step, step))
    return folder, parts


def drop(folder: str, name: str, parts: list, start: int, stop: int) -> None:
    target = Path(folder) / f"{name}.parquet"
    target.mkdir(exist_ok=True)
    for i in range(start, stop):
        path = target / f"part-{i:04d}.parquet"
        pq.write_table(parts[i], path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def test_national_quarterly_survives_a_restart(spark, sf001):
    folder, parts = land(sf001, "aggregated_transaction", 6)
    store = tempfile.mkdtemp(prefix="store-")
    drop(folder, "aggregated_transaction", parts, 0, 2)
    jobs.stream_national_quarterly(spark, folder, store=store, max_files_per_trigger=1)
    drop(folder, "aggregated_transaction", parts, 2, 6)
    got = jobs.stream_national_quarterly(spark, folder, store=store, max_files_per_trigger=2)
    assert_same(got, duck(sf001, NATIONAL_QUARTERLY_ALL_ROWS_SQL))
    again = jobs.stream_national_quarterly(spark, folder, store=store)
    assert_same(again, duck(sf001, NATIONAL_QUARTERLY_ALL_ROWS_SQL))


def test_latest_district_quarters_survive_a_restart(spark, sf001):
    folder, parts = land(sf001, "map_transaction", 5)
    store = tempfile.mkdtemp(prefix="store-")
    drop(folder, "map_transaction", parts, 0, 3)
    jobs.stream_latest_district_quarters(spark, folder, store=store, max_files_per_trigger=1)
    drop(folder, "map_transaction", parts, 3, 5)
    streamed = jobs.stream_latest_district_quarters(spark, folder, store=store, max_files_per_trigger=1)
    batch = restatements.merge_restatements(spark, sf001, store=tempfile.mkdtemp(prefix="store-"))
    assert rows_of(streamed) == rows_of(batch)


def test_a_new_store_starts_from_the_first_file(spark, sf0001):
    for stream in (jobs.stream_national_quarterly, jobs.stream_latest_district_quarters):
        first, second = (rows_of(stream(spark, sf0001, store=tempfile.mkdtemp(prefix="store-"))) for _ in range(2))
        assert first == second and first
