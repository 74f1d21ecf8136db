"""The episode change feed: normalising, validating and merging changes.

A change carries the full image of one episode (``uri``) after an insert or
update, or names a deleted ``uri``. Changes take effect in ``change_id``
order per ``uri``, whatever order they arrive in: the merged state of a uri
is simply the image of its change with the largest ``change_id`` (removed if
that change is a delete). This rule is commutative and idempotent, so a
change delivered twice, or applied again after a restart, changes nothing,
and a late change with a smaller ``change_id`` never overrides a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayflow.functions.expressions import stay_id
from stayflow.operators.stays import STAY_COLUMNS, StaySpec, build_stays
from stayflow.schema import CHANGE_IMAGE_COLUMNS, EPISODE_COLUMNS, EPISODE_SCHEMA, STAY_KEY

CHANGE_TYPES = ("insert", "update", "delete")


def change_kind(c: str = "change_type") -> Column:
    """The change type trimmed and lower-cased ('Update ' becomes 'update')."""
    return F.lower(F.trim(F.col(c)))


def normalise_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id`` with a normalised ``change_type``. Rows equal in
    ``change_id`` are exact copies, so whichever is kept is the change."""
    return changes.dropDuplicates(["change_id"]).withColumn("change_type", change_kind())


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per ``uri``, its valid change (insert, update or delete) with the largest
    ``change_id``: the change that decides the uri's merged state.

    One aggregation on ``uri``; the map-side partial aggregate keeps one change
    per uri per task, so repeated deliveries and superseded changes shrink
    before the shuffle. Repeated deliveries are exact copies, so they need no
    pass of their own.
    """
    valid = changes.withColumn("change_type", change_kind()).where(F.col("change_type").isin(*CHANGE_TYPES))
    fields = [c for c in valid.columns if c != "uri"]
    return (
        valid.groupBy("uri")
        .agg(F.max_by(F.struct(*[F.col(c) for c in fields]), F.col("change_id")).alias("_c"))
        .select("uri", *[F.col(f"_c.{c}").alias(c) for c in fields])
    )


def change_images(latest: DataFrame) -> DataFrame:
    """Latest non-delete changes as episode rows with the episode schema; the
    two record timestamps, absent from the feed, are null."""
    have = set(latest.columns)
    cols = [
        (F.col(f.name) if f.name in have and f.name in CHANGE_IMAGE_COLUMNS else F.lit(None))
        .cast(f.dataType).alias(f.name)
        for f in EPISODE_SCHEMA.fields
    ]
    return latest.where(F.col("change_type") != F.lit("delete")).select(*cols)


def merge_episodes(episodes: DataFrame, changes: DataFrame) -> DataFrame:
    """Episodes after the whole change feed, one row per ``uri``: each changed
    uri takes the image of its latest change (or is removed by a delete);
    unchanged episodes stay. Both steps are keyed on ``uri``, so the
    de-duplication and the anti-join share one shuffle."""
    latest = latest_changes(changes)
    kept = episodes.select(*[f.name for f in EPISODE_SCHEMA.fields]).dropDuplicates(["uri"]).join(
        latest.select("uri"), "uri", "left_anti"
    )
    return kept.unionByName(change_images(latest))


def episode_versions(episodes: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state of every ``uri``: the episode columns, ``version`` (0 for the
    extract, else one more than the ``batch_number`` that brought it), ``until``
    (the version that replaces it, null for the last), ``deleted``, and the stay
    of the state before it as ``before`` (null if there was none).

    A batch changes a uri if it brings a larger ``change_id`` than all before. Copies
    bring none, so they go in the same pass.
    """
    initial = episodes.select(
        *EPISODE_COLUMNS, F.lit(0).cast("long").alias("version"), F.lit(-1).cast("long").alias("change_id"),
        F.lit(False).alias("deleted"))
    valid = changes.withColumn("change_type", change_kind()).where(F.col("change_type").isin(*CHANGE_TYPES))
    images = [(F.col(f.name) if f.name in CHANGE_IMAGE_COLUMNS else F.lit(None)).cast(f.dataType).alias(f.name)
              for f in EPISODE_SCHEMA.fields]
    changed = valid.select(*images, (F.col("batch_number") + 1).alias("version"), "change_id",
                           (F.col("change_type") == "delete").alias("deleted"))
    by_version = Window.partitionBy("uri").orderBy("version", "change_id")
    so_far = by_version.rowsBetween(Window.unboundedPreceding, -1)
    stay = F.when(~F.col("deleted"), F.struct(*STAY_KEY))
    newer = initial.unionByName(changed).withColumn("_top", F.max("change_id").over(so_far)).where(
        "_top is null or change_id > _top")
    # of one batch, the last change counts
    last = newer.withColumn("_next", F.lead("version").over(by_version)).where("_next is null or _next > version")
    return last.withColumn("before", F.lag(stay).over(by_version)).withColumnRenamed("_next", "until").drop(
        "_top", "change_id")


def stay_versions(episodes: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every stay row: the stay columns, ``version`` and
    ``deleted``. Version 0 is the extract; each delivery batch gives a version,
    ``batch_number + 1``, to the stays that its changed episodes are or were in.
    A stay left without episodes gets one with ``deleted`` set.

    All versions are built at once: each episode is repeated for the batches that touch
    its stay while it is there, and the copies are rolled up by stay and version.
    """
    states = episode_versions(episodes, changes)
    later = states.where("version > 0")
    touched = later.where("not deleted").select(*STAY_KEY, "version").unionByName(
        later.where("before is not null").select(*(F.col(f"before.{c}").alias(c) for c in STAY_KEY), "version")).distinct()
    # one row a patient, so that each episode is joined once; a patient has at most one entry for each stay and batch
    batches = touched.groupBy("link_no").agg(F.collect_list(F.struct("cis_marker", "version")).alias("_touched"))
    present = states.where("not deleted").join(batches.hint("shuffle_hash"), "link_no", "left")
    here = F.filter(F.coalesce("_touched", F.array()), lambda t: t["cis_marker"].eqNullSafe(F.col("cis_marker")) & (
        t["version"] >= F.col("version")) & (F.col("until").isNull() | (F.col("until") > t["version"])))
    first = F.when(F.col("version") == 0, F.array(F.lit(0).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    members = present.withColumn("_at", F.explode(F.concat(first, F.transform(here, lambda t: t["version"])))).select(
        *EPISODE_COLUMNS, F.col("_at").alias("version"))
    built = build_stays(members, StaySpec(key=(*STAY_KEY, "version")), keep_keys=True).withColumn("admission_id", stay_id())
    filled = built.select(*STAY_COLUMNS, "version", F.lit(False).alias("deleted"))
    emptied = touched.select(stay_id().alias("admission_id"), "version").join(
        filled.select("admission_id", "version"), ["admission_id", "version"], "left_anti")
    return filled.unionByName(emptied.withColumn("deleted", F.lit(True)), allowMissingColumns=True)


def validate_changes(episodes: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per ``change_id``: ``change_id, uri, change_type, n_deliveries, status``.

    ``status`` is the first that applies: ``bad_type`` for an unknown type;
    ``missing_target`` for an update or delete of a uri that is neither in
    ``episodes`` nor inserted by an earlier change; ``existing_insert`` for an
    insert of a uri already in ``episodes``; else ``ok``.
    """
    per_change = changes.groupBy("change_id").agg(
        F.first("uri").alias("uri"),
        F.first(change_kind()).alias("change_type"),
        F.count(F.lit(1)).alias("n_deliveries"),
    )
    known = episodes.select("uri").distinct().withColumn("_known", F.lit(True))
    first_insert = (
        per_change.where(F.col("change_type") == F.lit("insert"))
        .groupBy("uri")
        .agg(F.min("change_id").alias("_first_insert"))
    )
    j = per_change.join(known, "uri", "left").join(first_insert, "uri", "left")
    is_known = F.coalesce(F.col("_known"), F.lit(False))
    inserted_before = F.coalesce(F.col("_first_insert") < F.col("change_id"), F.lit(False))
    status = (
        F.when(~F.coalesce(F.col("change_type").isin(*CHANGE_TYPES), F.lit(False)), F.lit("bad_type"))
        .when(F.col("change_type").isin("update", "delete") & ~is_known & ~inserted_before, F.lit("missing_target"))
        .when((F.col("change_type") == F.lit("insert")) & is_known, F.lit("existing_insert"))
        .otherwise(F.lit("ok"))
    )
    return j.select("change_id", "uri", "change_type", "n_deliveries", status.alias("status"))


def arrival_lateness(changes: DataFrame) -> DataFrame:
    """Per arrival date: feed rows, distinct changes, distinct changes received
    more than 24 hours after they happened, and the largest delay in hours."""
    delay_s = F.col("received_at").cast("double") - F.col("changed_at").cast("double")
    return changes.groupBy(F.to_date("received_at").alias("received_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("change_id").alias("n_changes"),
        F.count_distinct(F.when(delay_s > 24 * 3600, F.col("change_id"))).alias("n_late"),
        F.max(delay_s / 3600.0).alias("max_delay_hours"),
    )


def touched_stays(episodes: DataFrame, changes: DataFrame, last_change_id: int = 0) -> DataFrame:
    """Stays affected by the changes after ``last_change_id``: the stay named on
    each change row and the stay its uri belonged to before. Returns
    ``admission_id, n_changes`` (distinct changes touching the stay)."""
    new = changes.where(F.col("change_id") > F.lit(last_change_id)).select("change_id", "uri", "link_no", "cis_marker")
    before = new.select("change_id", "uri").join(
        episodes.select("uri", "link_no", "cis_marker").distinct(), "uri", "inner"
    )
    keys = new.select("change_id", "link_no", "cis_marker").unionByName(
        before.select("change_id", "link_no", "cis_marker")
    )
    return keys.groupBy("link_no", "cis_marker").agg(F.count_distinct("change_id").alias("n_changes")).select(
        stay_id().alias("admission_id"), "n_changes"
    )
