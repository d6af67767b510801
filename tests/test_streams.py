"""Streams over several files with a stop and restart equal their batch forms."""

import json
import os

import pyarrow.parquet as pq
import pytest

from reachline.operators import profiles as P
from reachline.plans.activation import sync_rows
from reachline.sources.versions import read_current
from reachline.streaming import jobs as S


def _split(src: str, folder: str, parts: int, sort_by: str | None = None, descending: bool = False):
    """Write a table as several Parquet files, optionally in a shuffled time order."""
    table = pq.read_table(src)
    if sort_by:
        table = table.sort_by([(sort_by, "descending" if descending else "ascending")])
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    return [table.slice(i * step, step) for i in range(parts)]


def _write(chunks, folder, start, stop):
    for i in range(start, stop):
        pq.write_table(chunks[i], os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def test_profile_stream_with_restart_equals_batch(spark, sf001, work):
    src = os.path.join(sf001, "customer_records.parquet")
    # Newest records first, so later batches bring older, late records.
    chunks = _split(src, f"{work}/in", 5, sort_by="updated_at", descending=True)
    _write(chunks, f"{work}/in", 0, 2)
    S.stream_profile_updates(S.file_stream(spark, f"{work}/in", max_files=1), f"{work}/store", f"{work}/cp",
                             "2025-07-01 00:00:00")
    _write(chunks, f"{work}/in", 2, 5)
    S.stream_profile_updates(S.file_stream(spark, f"{work}/in", max_files=1), f"{work}/store", f"{work}/cp",
                             "2025-07-01 00:00:00")
    streamed = sorted(tuple(r) for r in read_current(spark, f"{work}/store/profiles").collect())
    batch = sorted(tuple(r) for r in P.upsert_profiles(spark.read.parquet(src), "2025-07-01 00:00:00").collect())
    assert streamed == batch


def test_sync_stream_with_restart_equals_batch(spark, sf001, work):
    src = os.path.join(sf001, "customer_records.parquet")
    chunks = _split(src, f"{work}/in", 4, sort_by="updated_at", descending=True)
    _write(chunks, f"{work}/in", 0, 1)
    S.stream_incremental_sync(S.file_stream(spark, f"{work}/in", max_files=1), f"{work}/out", f"{work}/cp")
    _write(chunks, f"{work}/in", 1, 4)
    S.stream_incremental_sync(S.file_stream(spark, f"{work}/in", max_files=1), f"{work}/out", f"{work}/cp")
    streamed = {r.record_id: (r.external_id, r.email, r.outcome) for r in S.delivered_rows(spark, f"{work}/out").collect()}
    batch = {r.record_id: (r.external_id, r.email, r.outcome) for r in sync_rows(spark.read.parquet(src)).collect()}
    assert streamed == batch


def test_traffic_stream_counts_late_rows_once(spark, sf001, work):
    from compare import duck
    src = os.path.join(sf001, "web_events.parquet")
    chunks = _split(src, f"{work}/in", 4, sort_by="received_at", descending=True)
    _write(chunks, f"{work}/in", 0, 2)
    S.stream_daily_traffic(S.file_stream(spark, f"{work}/in", max_files=1), f"{work}/store", f"{work}/cp")
    _write(chunks, f"{work}/in", 2, 4)
    # The same rows delivered again in a new file must not be counted twice.
    pq.write_table(chunks[0], os.path.join(f"{work}/in", "redelivered.parquet"))
    S.stream_daily_traffic(S.file_stream(spark, f"{work}/in", max_files=2), f"{work}/store", f"{work}/cp")
    got = {r.day: r.sessions for r in read_current(spark, f"{work}/store/daily").collect()}
    want = dict(duck(sf001).sql(
        "SELECT (occurred_at AT TIME ZONE 'UTC')::DATE, count(DISTINCT session_id) FROM web_events "
        "WHERE lower(trim(event_type)) = 'page_view' GROUP BY 1").fetchall())
    assert got == want


def test_watermarked_daily_sessions_emit_closed_days_exactly(spark, sf001, work):
    from compare import duck
    src = os.path.join(sf001, "web_events.parquet")
    chunks = _split(src, f"{work}/in", 3, sort_by="received_at")
    _write(chunks, f"{work}/in", 0, 3)
    S.run_to_folder(S.daily_sessions_watermarked(S.file_stream(spark, f"{work}/in", max_files=1), "31 days"),
                    f"{work}/out", f"{work}/cp")
    got = {r.day: r.sessions for r in spark.read.parquet(f"{work}/out").collect()}
    want = dict(duck(sf001).sql(
        "SELECT (occurred_at AT TIME ZONE 'UTC')::DATE, count(DISTINCT session_id) FROM web_events "
        "WHERE lower(trim(event_type)) = 'page_view' GROUP BY 1").fetchall())
    assert got and all(got[d] <= want[d] for d in got)
    # Days well before the last watermark are closed and complete.
    last = max(want)
    closed = [d for d in got if (last - d).days > 62]
    assert closed and all(got[d] == want[d] for d in closed)


def test_first_delivery_of_a_record_is_reported(spark, work):
    tries = {(0, 0): [(1, "a", "failed"), (2, "b", "synced"), (3, None, "skipped"), (4, "d", "failed"), (None, "n", "failed")],
             (0, 1): [(1, "a2", "synced"), (4, "d2", "failed"), (None, "n2", "synced")],
             (1, 0): [(1, "a3", "synced"), (2, "b3", "failed"), (4, None, "failed")]}
    for (micro_batch, attempt), rows in tries.items():
        spark.createDataFrame([(k, e, e and f"{e}@example.org", o) for k, e, o in rows],
                              "record_id long, external_id string, email string, outcome string").write.parquet(
            f"{work}/rows/micro_batch={micro_batch}/attempt={attempt}")
    out = S.delivered_rows(spark, work)
    assert "SortAggregate" not in out._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in out.collect()} == {
        (1, "a2", "a2@example.org", "synced"), (2, "b", "b@example.org", "synced"), (3, None, None, "skipped"),
        (4, "d", "d@example.org", "failed"), (None, "n2", "n2@example.org", "synced")}
