"""Keeping a stored stay table current from the episode change feed, in
batches or as a stream.

The store only ever adds. Each applied batch writes, to a folder of its own, the
new versions of the episodes it changed, the new versions of the stays they
belong or belonged to, and by how much the alcohol cohort's yearly counts moved.
The batch counts once its entry in ``published`` is written, as the last step, so
a stop at any moment leaves either all of a batch or nothing of it. Readers take
the latest published version of each episode and stay.

- A change decides its episode's state if its ``change_id`` is larger than that
  of the state so far. Late, repeated and replayed changes thus need no care:
  what they would bring is either new or already there.
- Rows are laid out by key: ``episodes`` by patient, ``stays`` by stay, and
  ``places``, which tells the stay of each episode, by episode. A batch reads only
  the parts that can hold its keys. An episode that leaves a part stays there as
  deleted, so that each part is right by itself.
- Deleted episodes and stays left without episodes stay as markers.
- What a batch writes is in proportion to the stays it changes. After every
  ``compact_every`` batches all current versions are written anew, with the counts
  and the history since the last time, so that readers need few folders.
- Batches are numbered in the order they are applied. The versions of a stay are
  its history.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.functions.expressions import stay_id
from stayflow.operators.changes import change_images, latest_changes
from stayflow.operators.cohorts import ALCOHOL_DISCHARGED
from stayflow.operators.stays import STAY_COLUMNS, build_stays, stay_sources, without_copies
from stayflow.schema import CHANGE_SCHEMA, EPISODE_COLUMNS
from stayflow.sources.storage import materialise, path_exists, remove_path, sent

STAY_KEY = ["link_no", "cis_marker"]
_PUBLISHED = "version long, batch string, folder string, full boolean, last_change_id long"
#: The column that each table is laid out by.
LAYOUT = {"episodes": "link_no", "places": "uri", "stays": "admission_id"}
#: Stay columns that the yearly counts are made from. Every store has them.
COUNTED = ["admission_id", *ALCOHOL_DISCHARGED.columns()]


class StayStore:
    """A stay table kept current from the change feed, stored under ``root``.
    One writer at a time; any number of readers. ``parts`` says how finely tables are
    laid out by key. With ``columns``, only these columns of the stay table are kept (and
    those that the counts need), and of the episodes only what they are built from. Both
    stay the same for the life of a store."""

    def __init__(self, spark: SparkSession, root: str, parts: int = 16, compact_every: int = 50,
                 columns: list[str] | None = None):
        self.spark, self.root, self.parts, self.compact_every = spark, root.rstrip("/"), parts, compact_every
        self.columns = [c for c in STAY_COLUMNS if columns is None or c in columns or c in COUNTED]
        self.sources = stay_sources(self.columns)
        self.episode_columns = [c for c in EPISODE_COLUMNS if columns is None or c in self.sources]
        self.made_here = False

    def path(self, *names: str) -> str:
        return posixpath.join(self.root, *names)

    def folder(self, table: str, batch: str) -> str:
        """Where a batch's rows of a table are."""
        return self.path(table, f"batch={batch}")

    # Reading ------------------------------------------------------------

    def published(self) -> list:
        """Entries of the batches that count, by version. They are few: one a batch."""
        if not path_exists(self.spark, self.path("published")):
            return []
        return self.spark.read.schema(_PUBLISHED).parquet(self.path("published")).orderBy("version", "full").collect()

    def last_change_id(self) -> int:
        """Largest change_id applied so far (0 before any change)."""
        return max((e.last_change_id for e in self.published()), default=0)

    def _read(self, table: str, entries: list) -> DataFrame:
        return self.spark.read.option("basePath", self.path(table)).parquet(
            *(self.folder(table, e.folder) for e in entries)).drop("batch")

    def _recent(self) -> list:
        """Entries since the last full one, which is included."""
        entries = self.published()
        return entries[max(k for k, e in enumerate(entries) if e.full):]

    def _versions(self, table: str, keys: DataFrame | None = None) -> DataFrame:
        """Versions written since the last full set, which is included; with ``keys``,
        only of the parts that can hold them."""
        found = self._read(table, self._recent())
        return found if keys is None else found.where(self._can_hold(table, keys))

    def _can_hold(self, table: str, keys: DataFrame) -> Column:
        """Whether a row's part can hold one of the keys."""
        parts = [r[0] for r in keys.select(self._part(LAYOUT[table])).distinct().collect()]  # at most self.parts
        return F.col("part").isin(parts)

    def _current(self, table: str, key: list[str], order: str,
                 wanted: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """The latest version of each key, of the ``wanted`` rows. Rows of the full set
        stay where they are, but for those that a later batch replaces."""
        full, *news = self._recent()
        found = wanted(self._read(table, [full]))
        if not news:
            return found
        later = _latest(self._read(table, news), key, order)
        return found.join(sent(later.select(*key)), key, "left_anti").unionByName(wanted(later))

    def _part(self, column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(self.parts)).cast("int").alias("part")

    def episodes(self) -> DataFrame:
        """The merged episodes."""
        return self._current("episodes", ["uri", "part"], "_change_id").where("not _deleted").select(*self.episode_columns)

    def stays(self) -> DataFrame:
        """The current stay table, with its 26 columns or those that the store keeps."""
        return self._current("stays", ["admission_id"], "version").where("not deleted").select(*self.columns)

    def counts(self) -> DataFrame:
        """Current alcohol-cohort stays per admission year, years with none left out."""
        return self._versions("counts").groupBy("year").agg(F.sum("n_stays").alias("n_stays")).where("n_stays > 0")

    def history(self) -> DataFrame:
        """Every version of every stay; ``version`` 0 is the initial table."""
        compacted = [e for e in self.published() if _compacted(e)]
        news = [e for e in self._recent() if not _compacted(e)]
        if not compacted:
            return self._read("stays", news).drop("part")
        past = self._read("history", compacted)
        return past.unionByName(self._read("stays", news).drop("part")) if news else past

    # Writing ------------------------------------------------------------

    def _publish(self, version: int, batch: str, folder: str, full: bool, last_change_id: int) -> None:
        self.spark.createDataFrame([(version, batch, folder, full, last_change_id)], _PUBLISHED).coalesce(
            1).write.mode("append").parquet(self.path("published"))

    def _write(self, table: str, batch: str, rows: DataFrame, gather: bool = True) -> None:
        """Write a table of a batch, with its ``part`` if it has none yet. Unless the rows
        are those of a whole table, they are gathered first, so that a part has few files."""
        if "part" not in rows.columns:
            rows = rows.withColumn("part", self._part(LAYOUT[table]))
        (rows.hint("rebalance", "part") if gather else rows).write.partitionBy("part").parquet(self.folder(table, batch))

    def initialise(self, episodes: DataFrame) -> None:
        """Store the state built from a full extract. ``root`` must be new."""
        if self.published():
            raise ValueError(f"{self.root} already holds a stay table")
        self.made_here = not path_exists(self.spark, self.root)
        folder = f"initial-{uuid.uuid4().hex}"
        self._write("episodes", folder, without_copies(episodes.select(*self.episode_columns)).select(
            *self.episode_columns, F.lit(-1).cast("long").alias("_change_id"), F.lit(False).alias("_deleted")), gather=False)
        stored = self.spark.read.parquet(self.folder("episodes", folder))
        self._write("places", folder, stored.select("uri", *STAY_KEY, "_change_id", "_deleted"))
        self._write("stays", folder, build_stays(stored, columns=self.columns).select(
            *self.columns, F.lit(0).cast("long").alias("version"), F.lit(False).alias("deleted")), gather=False)
        _cohort(self.spark.read.parquet(self.folder("stays", folder)), 1).write.parquet(self.folder("counts", folder))
        self._publish(0, "initial", folder, True, 0)

    def apply(self, changes: DataFrame, batch: str | None = None) -> int:
        """Apply feed rows (any order, repeats allowed); returns how many
        episodes changed. A ``batch`` name that was applied before is skipped."""
        entries = self.published()
        if batch is not None and any(e.batch == batch for e in entries):
            return 0
        latest = materialise(latest_changes(changes.select(
            "change_id", "change_type", *(c for c in self.episode_columns if c in changes.columns))))
        before = _latest(self._versions("places", latest).join(latest.select("uri"), "uri", "left_semi"), ["uri"], "_change_id").select(
            "uri", F.col("_change_id").alias("_old_change"), F.col("_deleted").alias("_old_deleted"),
            *(F.col(c).alias(f"_old_{c}") for c in STAY_KEY))
        winners = materialise(latest.join(before, "uri", "left").where("_old_change is null or change_id > _old_change"))
        n, top = winners.agg(F.count(F.lit(1)), F.max("change_id")).first()
        if n == 0:
            return 0
        version, folder = entries[-1].version + 1, f"batch-{uuid.uuid4().hex}"

        images = change_images(winners).select(*self.episode_columns)
        change = winners.select("uri", F.col("change_id").alias("_change_id"))
        here = images.join(change, "uri").withColumn("_deleted", F.lit(False)).withColumn("part", self._part("link_no"))
        # where an episode was before, it is deleted now, unless its new version lies there as well
        old = winners.where("not _old_deleted").withColumn("part", self._part("_old_link_no")).where(
            (F.col("change_type") == "delete") | (F.col("part") != self._part("link_no")))
        left = old.select(*(F.col(f"_old_{f.name}").alias(f.name) if f.name in STAY_KEY else F.col("uri") if f.name == "uri" else F.lit(
            None).cast(f.dataType).alias(f.name) for f in images.schema), F.col("change_id").alias("_change_id"),
            F.lit(True).alias("_deleted"), "part")
        self._write("episodes", folder, here.unionByName(left))
        self._write("places", folder, winners.select("uri", *STAY_KEY, F.col("change_id").alias("_change_id"), (
            F.col("change_type") == "delete").alias("_deleted")))

        # the stays that the changed episodes are in now, and those they were in
        touched = materialise(winners.select(*STAY_KEY).unionByName(winners.where("_old_change is not null").select(
            *(F.col(f"_old_{c}").alias(c) for c in STAY_KEY))).distinct())
        # an episode belongs where its latest version says, whatever older ones say
        near, can_hold = sent(touched), self._can_hold("episodes", touched)
        others = self._current("episodes", ["uri", "part"], "_change_id", lambda rows: _in_stays(
            rows.where(can_hold).select(*self.sources, "part", "_change_id", "_deleted"), near)).where("not _deleted").join(
            sent(winners.select("uri")), "uri", "left_anti")
        rebuilt = materialise(build_stays(others.select(*self.sources).unionByName(images.select(*self.sources)), columns=self.columns))
        ids = materialise(touched.select(stay_id().alias("admission_id")).distinct())
        known = self._versions("stays", ids).select(*COUNTED, "version", "deleted")
        old = materialise(_latest(known.join(sent(ids), "admission_id", "left_semi"), ["admission_id"], "version"))
        emptied = old.where("not deleted").join(rebuilt.select("admission_id"), "admission_id", "left_anti").select(
            *(F.col(f.name) if f.name == "admission_id" else F.lit(None).cast(f.dataType).alias(f.name)
              for f in rebuilt.schema), F.lit(True).alias("deleted"))
        self._write("stays", folder, rebuilt.withColumn("deleted", F.lit(False)).unionByName(emptied).select(
            *self.columns, F.lit(version).cast("long").alias("version"), "deleted"))
        _cohort(rebuilt, 1).unionByName(_cohort(old.where("not deleted"), -1)).write.parquet(self.folder("counts", folder))
        self._publish(version, batch or folder, folder, False, int(top))
        if len(self._recent()) > self.compact_every:
            self.compact()
        return n

    def compact(self) -> None:
        """Write all current versions to one new folder, for faster reading, and with
        them the counts and all versions of stays since the last time."""
        recent, folder = self._recent(), f"compacted-{uuid.uuid4().hex}"
        news = [e for e in recent if not _compacted(e)]
        if not news:
            return
        for table, key, order in (("episodes", ["uri", "part"], "_change_id"), ("places", ["uri"], "_change_id"),
                                  ("stays", ["admission_id"], "version")):
            self._write(table, folder, self._current(table, key, order))
        self._read("stays", news).drop("part").write.parquet(self.folder("history", folder))
        self.counts().write.parquet(self.folder("counts", folder))
        self._publish(recent[-1].version, folder, folder, True, recent[-1].last_change_id)

    def remove(self) -> None:
        """Delete the store, if this object made it."""
        if self.made_here:
            remove_path(self.spark, self.root)

    def stream(self, source_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
               available_now: bool = True):
        """Apply the change feed stored as files under ``source_path`` as a
        stream, in arrival order, one micro-batch at a time. Progress lives in
        ``checkpoint``; a restarted query resumes after the last committed batch."""
        reader = self.spark.readStream.schema(CHANGE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        writer = reader.parquet(source_path).writeStream.foreachBatch(
            lambda rows, number: self.apply(rows, f"{checkpoint}#{number}") and None).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def _compacted(entry) -> bool:
    return entry.folder.startswith("compacted-")


def _latest(versions: DataFrame, key: list[str], order: str) -> DataFrame:
    """The version of each key with the largest ``order``."""
    rest = [c for c in versions.columns if c not in key]
    return versions.groupBy(*key).agg(F.max_by(F.struct(*rest), order).alias("_v")).select(
        *(F.col(c) if c in key else F.col(f"_v.{c}").alias(c) for c in versions.columns))


def _in_stays(episodes: DataFrame, stays: DataFrame) -> DataFrame:
    """Episodes of the given stays; a null stay marker is a stay of its own."""
    other = stays.select(F.col("link_no").alias("_l"), F.col("cis_marker").alias("_c"))
    return episodes.join(other, (F.col("link_no") == F.col("_l")) & F.col("cis_marker").eqNullSafe(F.col("_c")), "left_semi")


def _cohort(stays: DataFrame, sign: int) -> DataFrame:
    """Alcohol-cohort stays per admission year, added or taken away."""
    return stays.where(ALCOHOL_DISCHARGED.test()).groupBy(F.year("admission_date").cast("int").alias("year")).agg(
        (F.count(F.lit(1)) * sign).cast("bigint").alias("n_stays"))
