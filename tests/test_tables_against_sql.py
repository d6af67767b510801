"""Profile, rule, data-test and report queries against reference SQL run by DuckDB."""

import pytest
from reachline.plans import commerce, profiles, quality


def test_streams_equal_batch(spark, sf001):
    from reachline.plans import streams
    from reachline.plans import activation
    stream = {r.record_id: (r.external_id, r.email, r.outcome)
              for r in streams.stream_incremental_sync(spark, sf001).collect()}
    from reachline.sources.tables import tables
    rows = activation.sync_rows(tables(spark, sf001)("customer_records")).collect()
    assert stream == {r.record_id: (r.external_id, r.email, r.outcome) for r in rows}
    streamed = sorted(tuple(r) for r in streams.stream_profile_updates(spark, sf001).collect())
    batch = sorted(tuple(r) for r in profiles.upsert_profiles(spark, sf001).collect())
    assert streamed == batch
    traffic = {r.day: r.sessions for r in streams.stream_daily_traffic(spark, sf001).collect()}
    from compare import duck
    want = dict(duck(sf001).sql(
        "SELECT (occurred_at AT TIME ZONE 'UTC')::DATE, count(DISTINCT session_id) FROM web_events "
        "WHERE lower(trim(event_type)) = 'page_view' GROUP BY 1").fetchall())
    assert traffic == want
