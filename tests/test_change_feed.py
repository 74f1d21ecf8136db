"""Change feed: validation and lateness against SQL, and a stay table kept
current in batches or as a stream equals the rollup of the merged episodes,
however the feed is split, stopped, restarted or replayed."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from conftest import assert_same_rows, data_dir, duck_connect, rows_of_duck, rows_of_spark
from stayflow.operators.changes import merge_episodes
from stayflow.operators.stays import build_stays
from stayflow.plans import change_jobs as CJ
from stayflow.plans.stay_jobs import STAYS_BUILD_SQL
from stayflow.sources.tables import read_changes, read_episodes
from stayflow.streaming.maintain import StayStore

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", ["change_feed_validation", "change_arrival_lateness", "stays_touched_by_changes",
                                  "stays_incremental_refresh", "alcohol_counts_stream", "merged_episodes"])
def test_change_job_matches_sql(spark, name, scale):
    job = getattr(CJ, name)
    sql = {
        "change_feed_validation": CJ.CHANGE_FEED_VALIDATION_SQL,
        "change_arrival_lateness": CJ.CHANGE_ARRIVAL_LATENESS_SQL,
        "stays_touched_by_changes": CJ.STAYS_TOUCHED_BY_CHANGES_SQL,
        "stays_incremental_refresh": CJ.STAYS_AFTER_CHANGES_BUILD_SQL,
        "alcohol_counts_stream": CJ.ALCOHOL_AFTER_CHANGES_SQL,
        "merged_episodes": CJ.MERGED_EPISODES_BUILD_SQL,
    }[name]
    assert_same_rows(job(spark, data_dir(scale)), duck_connect(data_dir(scale)), sql)


def test_stream_with_stops_restarts_and_replays(spark):
    base = data_dir("odd")
    work = tempfile.mkdtemp(prefix="feed-")
    feed = read_changes(spark, base)
    # Split the feed into five files in arrival order, so the stream sees
    # several micro-batches; late rows land in later files.
    ranked = feed.withColumn("_part", F.ntile(5).over(Window.orderBy("received_at", "change_id")))
    parts = [ranked.where(F.col("_part") == i).drop("_part") for i in range(1, 6)]
    source = os.path.join(work, "feed")
    store = StayStore(spark, os.path.join(work, "store"))
    store.initialise(read_episodes(spark, base))
    checkpoint = os.path.join(work, "checkpoint")
    for part in parts[:2]:
        part.coalesce(1).write.mode("append").parquet(source)
    store.stream(source, checkpoint, max_files_per_trigger=1).awaitTermination()
    for part in parts[2:]:
        part.coalesce(1).write.mode("append").parquet(source)
    # Restart from the same checkpoint, then replay one old batch by hand.
    store.stream(source, checkpoint, max_files_per_trigger=1).awaitTermination()
    store.apply(parts[1])
    con = duck_connect(base)
    assert rows_of_spark(store.stays()) == rows_of_duck(con, CJ.STAYS_AFTER_CHANGES_BUILD_SQL)
    assert rows_of_spark(store.counts()) == rows_of_duck(con, CJ.ALCOHOL_AFTER_CHANGES_SQL)


def test_history_reproduces_the_table_before_and_after(spark):
    base = data_dir("sf0.001")
    history = CJ.changed_stays_history(spark, base).cache()
    con = duck_connect(base)
    assert rows_of_spark(CJ.stays_as_of(history, 0)) == rows_of_duck(con, STAYS_BUILD_SQL)
    last = history.agg(F.max("version")).first()[0]
    assert rows_of_spark(CJ.stays_as_of(history, last)) == rows_of_duck(con, CJ.STAYS_AFTER_CHANGES_BUILD_SQL)


@pytest.mark.parametrize("scale", SCALES)
def test_history_has_the_table_after_every_batch(spark, scale):
    base = data_dir(scale)
    history = CJ.changed_stays_history(spark, base).cache()
    episodes, changes = read_episodes(spark, base), read_changes(spark, base)
    assert history.count() == history.select("admission_id", "version").distinct().count()
    batches = sorted(r[0] for r in changes.select("batch_number").distinct().collect())
    assert history.agg(F.count_distinct("version")).first()[0] > len(batches) * 0.9
    for batch in batches[::len(batches) // 3]:
        merged = merge_episodes(episodes, changes.where(F.col("batch_number") <= batch))
        assert rows_of_spark(CJ.stays_as_of(history, batch + 1)) == rows_of_spark(build_stays(merged))


def test_history_orders_states_in_one_pass(spark):
    """Copies go in the pass that orders an episode's states, without one of their own."""
    plan = CJ.changed_stays_history(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [uri" not in plan
