"""The stored stay table equals a rollup of the merged episodes after every
batch, however changes are delivered, stopped or replayed. Small feeds are built
here from a few stored episodes."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, rows_of_spark
from stayflow.operators import cohorts
from stayflow.operators.changes import merge_episodes
from stayflow.operators.stays import STAY_COLUMNS, build_stays, without_copies
from stayflow.plans.change_jobs import stays_as_of
from stayflow.sources import storage
from stayflow.sources.tables import read_episodes
from stayflow.streaming.maintain import COUNTED, StayStore


@pytest.fixture(scope="module")
def episodes(spark):
    return read_episodes(spark, data_dir("sf0.001")).where("link_no % 10 = 1").cache()


@pytest.fixture()
def store(spark, episodes):
    made = StayStore(spark, os.path.join(tempfile.mkdtemp(prefix="stays-"), "store"))
    made.initialise(episodes)
    return made


def changes(episodes, **columns):
    """Feed rows for some episodes; ``columns`` are SQL expressions."""
    feed = episodes.drop("date_record_inserted", "date_last_amended").dropDuplicates(["uri"])
    times = {"changed_at": "timestamp'2025-01-01'", "received_at": "timestamp'2025-01-02'", "batch_number": "1L"}
    return feed.withColumns({k: F.expr(v) for k, v in {**times, **columns}.items()})


def current(episodes, *feeds):
    feed = feeds[0]
    for more in feeds[1:]:
        feed = feed.unionByName(more)
    return rows_of_spark(build_stays(merge_episodes(episodes, feed)).select(*STAY_COLUMNS))


def test_late_changes_and_versions(spark, episodes, store):
    """A later batch brings smaller change ids; each version can be read again."""
    first = changes(episodes.where("uri % 3 = 0"), change_id="1000000 + uri", change_type="'update'", main_condition="'C509'")
    late = changes(episodes.where("uri % 2 = 0"), change_id="uri + 1", change_type="'Update '", main_condition="'K703'")
    tables = [rows_of_spark(store.stays())]
    for feed in (first, late):
        store.apply(feed)
        tables.append(rows_of_spark(store.stays()))
    assert tables[1] == current(episodes, first)
    assert tables[2] == current(episodes, first, late)
    assert store.apply(late) == store.apply(first) == 0
    assert [rows_of_spark(stays_as_of(store.history(), v)) for v in (0, 1, 2)] == tables
    assert rows_of_spark(store.counts()) == rows_of_spark(
        cohorts.stay_counts(store.stays(), cohorts.ALCOHOL_DISCHARGED).select("year", "n_stays"))


def test_everything_deleted_and_moved(episodes, store):
    """Episodes move to another stay, then all go."""
    moved = changes(episodes, change_id="uri + 1", change_type="'update'", cis_marker="cis_marker + 100")
    gone = changes(episodes, change_id="uri + 1000000000", change_type="'delete'")
    store.apply(moved)
    assert rows_of_spark(store.stays()) == current(episodes, moved)
    store.compact()
    assert rows_of_spark(store.stays()) == current(episodes, moved)
    store.apply(gone)
    assert store.stays().count() == store.episodes().count() == store.counts().count() == 0


@pytest.mark.parametrize("write", ["episodes", "places", "stays", "counts", "published"])
def test_stop_between_writes(monkeypatch, episodes, store, write):
    """A stop just before any of a batch's writes leaves the table as it was;
    the batch can then be applied again."""
    from pyspark.sql import DataFrameWriter

    feed = changes(episodes.where("uri % 5 = 0"), change_id="uri + 1", change_type="'update'", cis_marker="cis_marker + 1")
    before, real = rows_of_spark(store.stays()), DataFrameWriter.parquet

    def stop(self, path, *args, **more):
        if f"/{write}/batch=" in path or path.endswith(f"/{write}"):
            raise KeyboardInterrupt(write)
        return real(self, path, *args, **more)

    monkeypatch.setattr(type(episodes.write), "parquet", stop)
    with pytest.raises(KeyboardInterrupt):
        store.apply(feed, "batch")
    monkeypatch.undo()
    assert rows_of_spark(store.stays()) == before
    store.apply(feed, "batch")
    assert store.apply(feed, "batch") == 0
    assert rows_of_spark(store.stays()) == current(episodes, feed)


def test_written_rows_follow_the_change(spark, episodes, store):
    one = changes(episodes.limit(1), change_id="5000000000L", change_type="'update'", sex="'1'")
    store.apply(one)
    entry = store.published()[-1]
    assert spark.read.parquet(store.folder("episodes", entry.folder)).count() == 1
    assert spark.read.parquet(store.folder("stays", entry.folder)).count() == 1
    assert store.last_change_id() == 5_000_000_000


def test_a_batch_reads_only_its_parts(episodes, store):
    """One changed patient lies in one part of each table, and the others aren't read."""
    keys = episodes.limit(1).select("uri", "link_no")
    for table in ("episodes", "places"):
        every, some = store._versions(table), store._versions(table, keys)
        assert 0 < len(some.inputFiles()) and some.select("part").distinct().count() == 1 < every.select("part").distinct().count()
        assert "PartitionFilters: [isnotnull(part" in some._jdf.queryExecution().toString()


def test_many_batches_read_few_folders(spark, episodes):
    """The store compacts itself; episodes move between patients meanwhile."""
    store = StayStore(spark, os.path.join(tempfile.mkdtemp(prefix="stays-"), "store"), parts=4, compact_every=2)
    store.initialise(episodes)
    feeds, tables = [], [rows_of_spark(store.stays())]
    for k in range(5):
        feeds.append(changes(episodes.where(f"uri % 4 = {k % 4}"), change_id=f"{k + 1} * 1000000000L + uri", change_type="'update'",
                             link_no=f"link_no + {k % 2}"))
        store.apply(feeds[-1])
        tables.append(rows_of_spark(store.stays()))
        assert tables[-1] == current(episodes, *feeds)
        assert len(store._recent()) <= 2
    assert [rows_of_spark(stays_as_of(store.history(), v)) for v in range(6)] == tables
    assert rows_of_spark(store.counts()) == rows_of_spark(
        cohorts.stay_counts(store.stays(), cohorts.ALCOHOL_DISCHARGED).select("year", "n_stays"))
    assert rows_of_spark(store.episodes().select("uri")) == rows_of_spark(episodes.select("uri").distinct())


def test_copies_go_without_moving_the_table(spark, monkeypatch):
    """Rows that come once aren't grouped, however the repeated ids are joined."""
    table = spark.range(100).select(F.col("id").alias("uri"), (F.col("id") * 2).alias("link_no"))
    sent_twice = table.union(table.where("uri % 10 = 0"))
    for bound in (1000, 0):
        monkeypatch.setattr(storage, "SENT_ROWS", bound)
        once = without_copies(sent_twice)
        assert rows_of_spark(once) == rows_of_spark(table)
        assert once._jdf.queryExecution().optimizedPlan().children().apply(0).toString().count("Aggregate") == 0


def test_stays_that_no_batch_replaces_are_not_grouped(episodes, store):
    """The stay table is read from the full set but for the stays of later batches."""
    store.apply(changes(episodes.limit(1), change_id="uri + 1", change_type="'update'", sex="'1'"))
    assert store.stays()._jdf.queryExecution().optimizedPlan().children().apply(0).toString().count("Aggregate") == 0


def test_a_store_of_the_counts_keeps_only_their_columns(spark, episodes):
    store = StayStore(spark, os.path.join(tempfile.mkdtemp(prefix="stays-"), "store"), columns=COUNTED)
    store.initialise(episodes)
    feed = changes(episodes.where("uri % 3 = 0"), change_id="uri + 1", change_type="'update'", main_condition="'K703'",
                   cis_marker="cis_marker + 1")
    store.apply(feed)
    assert set(store.stays().columns) == set(COUNTED)
    assert not {"surname", "location", "dr_postcode"} & set(store.episodes().columns)
    wanted = build_stays(merge_episodes(episodes, feed))
    assert rows_of_spark(store.stays().select(*COUNTED)) == rows_of_spark(wanted.select(*COUNTED))
    assert rows_of_spark(store.counts()) == rows_of_spark(
        cohorts.stay_counts(wanted, cohorts.ALCOHOL_DISCHARGED).select("year", "n_stays"))
