"""Work on the county feed is dealt over more tasks as the feed grows, so that no task outgrows its memory."""

from __future__ import annotations

import pytest

from casemetrics.operators import feed as feed_ops
from casemetrics.plans import feed
from tests.conftest import plan_text
from tests.test_streaming import make_feed


@pytest.mark.parametrize("query", [feed.county_reporting_gaps, feed.revision_report, feed.current_feed, feed.county_weekly_change])
def test_tasks_grow_in_number_with_the_feed(spark, scratch, monkeypatch, query):
    monkeypatch.setattr(feed_ops, "TASK_ROWS", 3)
    rows = make_feed()
    rows.to_parquet(f"{scratch}/county_reports.parquet", index=False)
    assert f", {-(-len(rows) // 3)})" in plan_text(query(spark, scratch))
