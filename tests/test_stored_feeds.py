"""Tables written for other teams hold what their queries compute."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from lakeward.operators.feeds import latest_state
from lakeward.plans import feeds, lake, stored_feeds
from lakeward.plans.tables import load
from lakeward.sources.versioned import VersionedTable


def same(left, right) -> bool:
    return left.columns == right.columns and Counter(left.collect()) == Counter(right.collect())


def test_written_tables_equal_their_queries(spark, sf0001, scratch_dir):
    for _ in range(2):  # overwriting leaves one copy
        stored = stored_feeds.store_green_trips(spark, sf0001, f"{scratch_dir}/green")
    assert same(stored, lake.validate_green_trips(spark, sf0001))
    assert same(stored_feeds.store_rejected_zone_rows(spark, sf0001), feeds.zone_feed_bad_rows(spark, sf0001))


def test_deliveries_merged_in_any_order_give_the_latest_zones(spark, sf0001, scratch_dir):
    feed = load(spark, sf0001, "zone_feed")
    table = VersionedTable(spark, f"{scratch_dir}/latest")
    late = F.xxhash64("run_id") % 2 == 0
    stored_feeds.merge_deliveries(table, feed.where(late), feed, feeds.DEFAULT_CTX)
    stored_feeds.merge_deliveries(table, feed.where(~late), feed, feeds.DEFAULT_CTX)
    assert same(table.read(), latest_state(feed))
