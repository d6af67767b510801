"""Queries without a fixed SQL form, checked by their laws or a brute-force version."""

import csv
import glob
import json
import os

import pandas as pd
import pyarrow.parquet as pq

from reachline.plans import activation, jobs, profiles, quality
from reachline.session import local_path, new_work_dir


def test_batches_hold_every_ok_payload_once(spark, sf001):
    batches = activation.batch_payloads(spark, sf001).collect()
    ok = {r.record_id: json.loads(r.payload) for r in activation.payload_attributes(spark, sf001).collect()
          if r.status == "ok"}
    assert all(1 <= b.records <= 75 for b in batches)
    seen = [p for b in batches for p in json.loads(b.body)["attributes"]]
    assert len(seen) == len(ok) == sum(b.records for b in batches)
    assert sorted(json.dumps(p, sort_keys=True) for p in seen) == sorted(json.dumps(p, sort_keys=True)
                                                                         for p in ok.values())
    again = activation.batch_payloads(spark, sf001).collect()
    assert sorted((b.batch_id, b.body) for b in again) == sorted((b.batch_id, b.body) for b in batches)


def test_delivery_records_every_batch(spark, sf001):
    out = activation.deliver_batches(spark, sf001).collect()
    batches = activation.batch_payloads(spark, sf001).collect()
    assert sorted(r.batch_id for r in out) == sorted(b.batch_id for b in batches)
    assert all(r.status == "sent" and r.synced == r.records for r in out)


def test_sync_run_counts_balance_and_reruns_match(spark, sf001):
    first = activation.reverse_etl_sync(spark, sf001).collect()
    second = activation.reverse_etl_sync(spark, sf001).collect()
    key = lambda rows: sorted((r.record_id, r.external_id, r.outcome, r.payload) for r in rows)
    assert key(first) == key(second)
    records = pq.read_table(os.path.join(sf001, "customer_records.parquet")).to_pandas()
    read = records[records.updated_at > pd.Timestamp("2024-01-01", tz="UTC")].record_id.nunique()
    assert len(first) == read
    synced = [r for r in first if r.outcome == "synced"]
    per_batch = pd.Series([r.batch_id for r in synced]).value_counts()
    assert per_batch.max() <= 75 and all(r.payload is None for r in first if r.outcome == "skipped")


def test_redaction_leaves_no_email(spark, sf001):
    out = profiles.redact_text(spark, sf001).collect()
    tickets = pq.read_table(os.path.join(sf001, "support_tickets.parquet")).to_pandas()
    assert len(out) == tickets.ticket_id.nunique()
    assert not any("@" in (r.redacted_text or "").replace("<EMAIL_ADDRESS>", "") and r.emails_found for r in out)
    assert sum(r.emails_found for r in out) > 0 and sum(r.names_found for r in out) > 0


def test_detail_has_one_record_per_profile(spark, sf001):
    detail = profiles.customer_detail(spark, sf001)
    prof = profiles.upsert_profiles(spark, sf001)
    assert detail.count() == prof.count()
    assert detail.selectExpr("max(size(events))").collect()[0][0] <= 50


def test_profile_tables_against_pandas(spark, sf001):
    got = {(r.table_name, r.column): (r.rows, r.non_empty, r.apparent_type)
           for r in quality.profile_tables(spark, sf001).collect()}
    for name in ("customer_records", "support_tickets"):
        df = pq.read_table(os.path.join(sf001, f"{name}.parquet")).to_pandas()
        for col in df.columns:
            text = df[col].map(lambda v: None if v is None or (isinstance(v, float) and pd.isna(v)) else str(v))
            vals = [t.strip() for t in text if t is not None and t.strip() != ""]
            rows, non_empty, kind = got[(name, col)]
            assert rows == len(df) and non_empty == len(vals), (name, col)
            if vals and all(v.lower() in ("true", "false", "1", "0", "yes", "no") for v in vals):
                assert kind == "boolean", (name, col)
            elif not vals:
                assert kind == "string", (name, col)


def test_reports_run_and_are_bounded(spark, sf001):
    dash = jobs.dashboard_stats(spark, sf001).collect()[0]
    assert len(dash.top_segments) <= 5 and len(dash.latest_activations) <= 5
    assert jobs.delivery_search(spark, sf001).count() <= 50
    acts = jobs.active_activations(spark, sf001).collect()
    assert len({a.activation_id for a in acts}) == len(acts)


def test_an_export_is_one_file_with_a_header(spark, tmp_path):
    from reachline.sources.files import export_csv
    rows = [(i, f'line {i}\nwith "quotes", a comma\rand returns' if i % 7 else None) for i in range(1000)]
    df = spark.createDataFrame(rows, "id int, text string").repartition(5).orderBy("id")
    path = export_csv(df, str(tmp_path / "out"))
    with open(path, newline="") as f:
        read = list(csv.reader(f))
    assert read == [["id", "text"], *[[str(i), t or ""] for i, t in rows]]
    assert json.load(open(tmp_path / "out" / "_EXPORT.json"))["rows"] == 1000


def test_csv_exports_are_written_in_parts(spark, tmp_path):
    from reachline.sources.files import export_manifest, write_csv
    path = write_csv(spark.range(0, 90, 1, 3), str(tmp_path / "out"))
    export_manifest(spark, path, 90, ["id"])
    parts = json.loads((tmp_path / "out" / "_EXPORT.json").read_text())["parts"]
    lines = [(tmp_path / "out" / p).read_text().split() for p in parts]
    assert len(parts) == 3 and all(x[0] == '"id"' for x in lines)
    assert [int(v.strip('"')) for x in lines for v in x[1:]] == list(range(90))


def test_work_dirs_are_unique(spark):
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and local_path("file:/a/b") == "/a/b"


def test_import_reports_every_input(spark, sf001):
    folder = new_work_dir(spark, "x").rsplit("/", 1)[0]
    before = set(glob.glob(f"{local_path(folder)}/customer_import-*"))
    profiles.customer_file_import(spark, sf001)
    (new,) = set(glob.glob(f"{local_path(folder)}/customer_import-*")) - before
    report = {r.input: r for r in spark.read.parquet(f"{new}/load_report").collect()}
    assert set(report) == {"customer_records", "shop_orders", "support_tickets", "web_events"}
    for name, r in report.items():
        assert r.rows_read == r.rows_loaded + r.rows_rejected == spark.read.parquet(f"{sf001}/{name}.parquet").count()
        assert r.rows_loaded > 0
