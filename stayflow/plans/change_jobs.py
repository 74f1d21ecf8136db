"""Change-feed jobs: validation, delivery lateness, touched stays, and keeping
the stay table (and the alcohol-cohort counts) current in batches or as a
stream.

Each maintaining job starts a fresh store under the session's shared folder
(``spark.checkpoint.dir``), initialises it from the episode extract, applies the
whole feed and removes the store again, so its result can be compared with a
rollup of the merged episodes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayflow.operators import changes as CH
from stayflow.operators.stays import STAY_COLUMNS
from stayflow.plans.stay_jobs import STAYS_ALCOHOL_BY_YEAR_SQL, STAYS_SQL, stays_sql
from stayflow.schema import CHANGE_IMAGE_COLUMNS
from stayflow.sources.storage import materialise, work_path
from stayflow.sources.tables import read_changes, read_episodes, table_path
from stayflow.streaming.maintain import COUNTED, StayStore


def _feed_files(base_dir: str) -> str:
    """The change-feed table as a file pattern, which a file stream accepts
    whether the table is stored as one file or as a folder of files."""
    return table_path(base_dir, "episode_changes") + "*"


def _new_store(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> StayStore:
    """A store of its own for one job, holding the stays of the extract."""
    store = StayStore(spark, work_path(spark, name, uuid.uuid4().hex), columns=columns)
    store.initialise(read_episodes(spark, base_dir))
    return store


def _streamed(store: StayStore, base_dir: str) -> StayStore:
    """Read the whole feed as a stream into the store."""
    store.stream(_feed_files(base_dir), store.path("stream_checkpoint")).awaitTermination()
    return store


def _kept(store: StayStore, result: DataFrame) -> DataFrame:
    """The result stored on its own, so that the job's store needn't stay."""
    spark, path = result.sparkSession, work_path(result.sparkSession, "results", uuid.uuid4().hex)
    result.write.parquet(path)
    store.remove()
    return spark.read.parquet(path)


def change_feed_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct change with its delivery count and a status. Changes whose
    status is not 'ok' are also stored for review, whole rows as delivered."""
    changes = read_changes(spark, base_dir)
    judged = materialise(CH.validate_changes(read_episodes(spark, base_dir), changes))
    store_quarantined(changes, judged, work_path(spark, "quarantined_changes", uuid.uuid4().hex))
    return judged


def store_quarantined(changes: DataFrame, judged: DataFrame, path: str) -> None:
    """Write the feed rows whose change isn't 'ok', with its ``status``."""
    rejected = judged.where(F.col("status") != "ok").select("change_id", "status")
    changes.join(rejected, "change_id").write.parquet(path)


CHANGE_FEED_VALIDATION_SQL = """
WITH c AS (
  SELECT change_id, any_value(uri) AS uri, any_value(lower(trim(change_type))) AS change_type,
         count(*) AS n_deliveries
  FROM episode_changes GROUP BY change_id
),
k AS (SELECT DISTINCT uri FROM episodes),
i AS (SELECT uri, min(change_id) AS first_insert FROM c WHERE change_type = 'insert' GROUP BY uri)
SELECT c.change_id, c.uri, c.change_type, c.n_deliveries,
  CASE WHEN c.change_type NOT IN ('insert', 'update', 'delete') THEN 'bad_type'
       WHEN c.change_type IN ('update', 'delete') AND k.uri IS NULL
            AND NOT COALESCE(i.first_insert < c.change_id, false) THEN 'missing_target'
       WHEN c.change_type = 'insert' AND k.uri IS NOT NULL THEN 'existing_insert'
       ELSE 'ok' END AS status
FROM c LEFT JOIN k ON k.uri = c.uri LEFT JOIN i ON i.uri = c.uri
"""


def change_arrival_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: rows, distinct changes, late changes and the largest delay."""
    return CH.arrival_lateness(read_changes(spark, base_dir))


CHANGE_ARRIVAL_LATENESS_SQL = """
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS n_rows, count(DISTINCT change_id) AS n_changes,
       count(DISTINCT change_id) FILTER (WHERE epoch(received_at) - epoch(changed_at) > 86400) AS n_late,
       max((epoch(received_at) - epoch(changed_at)) / 3600.0) AS max_delay_hours
FROM episode_changes GROUP BY 1
"""


def stays_touched_by_changes(spark: SparkSession, base_dir: str, last_change_id: int = 0) -> DataFrame:
    """Stays affected by the changes after ``last_change_id``."""
    return CH.touched_stays(read_episodes(spark, base_dir), read_changes(spark, base_dir), last_change_id)


STAYS_TOUCHED_BY_CHANGES_SQL = """
WITH c AS (SELECT DISTINCT change_id, uri, link_no, cis_marker FROM episode_changes WHERE change_id > 0),
e AS (SELECT DISTINCT uri, link_no, cis_marker FROM episodes),
k AS (
  SELECT change_id, link_no, cis_marker FROM c
  UNION ALL
  SELECT c.change_id, e.link_no, e.cis_marker FROM c JOIN e ON e.uri = c.uri
)
SELECT CAST(link_no AS VARCHAR) || '-' || COALESCE(CAST(cis_marker AS VARCHAR), '') AS admission_id,
       count(DISTINCT change_id) AS n_changes
FROM k GROUP BY link_no, cis_marker
"""

# Episodes after the feed: the latest valid change per uri decides its row.
MERGED_EPISODES_SQL = f"""(
  WITH c AS (
    SELECT *, lower(trim(change_type)) AS kind FROM (SELECT DISTINCT * FROM episode_changes)
    WHERE lower(trim(change_type)) IN ('insert', 'update', 'delete')
    QUALIFY row_number() OVER (PARTITION BY uri ORDER BY change_id DESC) = 1
  )
  SELECT DISTINCT * FROM episodes WHERE uri NOT IN (SELECT uri FROM c)
  UNION ALL BY NAME
  SELECT {', '.join(CHANGE_IMAGE_COLUMNS)}, CAST(NULL AS TIMESTAMP) AS date_record_inserted,
         CAST(NULL AS TIMESTAMP) AS date_last_amended
  FROM c WHERE kind <> 'delete'
)"""

STAYS_AFTER_CHANGES_SQL = stays_sql(MERGED_EPISODES_SQL)
MERGED_EPISODES_BUILD_SQL = f"SELECT * FROM {MERGED_EPISODES_SQL}"


def merged_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The episode extract with the whole change feed applied."""
    return CH.merge_episodes(read_episodes(spark, base_dir), read_changes(spark, base_dir))


def stays_incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the stay table from the extract, then refresh it with the change
    feed, writing only the touched stays; returns the refreshed table."""
    store = _new_store(spark, base_dir, "stays_refresh")
    store.apply(read_changes(spark, base_dir))
    return _kept(store, store.stays())


def stays_stream_maintain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the stay table from the extract, then apply the change feed read
    as a stream until it is exhausted; returns the maintained table."""
    store = _streamed(_new_store(spark, base_dir, "stays_stream"), base_dir)
    return _kept(store, store.stays())


def alcohol_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alcohol-related stays per admission year, kept current while the change
    feed streams in; returns the counts after the whole feed. The stay table behind
    them has only the columns that decide them."""
    store = _streamed(_new_store(spark, base_dir, "alcohol_counts", columns=COUNTED), base_dir)
    return _kept(store, store.counts())


def changed_stays_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every stay row as the feed is delivered: version 0 from
    the extract, then one for each delivery batch, for the stays it touched (a
    stay left without episodes gets a version with ``deleted`` set). The stay
    table as of version ``v`` is each stay's latest version at or below ``v``,
    when it is not deleted; batch ``b`` gives version ``b + 1``."""
    return CH.stay_versions(read_episodes(spark, base_dir), read_changes(spark, base_dir))


def stays_as_of(history: DataFrame, version: int) -> DataFrame:
    """The stay table as it stood after the changes up to ``version``."""
    latest = history.where(F.col("version") <= F.lit(version)).groupBy("admission_id").agg(
        F.max_by(F.struct(*[c for c in history.columns if c != "admission_id"]), "version").alias("_s")
    )
    return latest.where(~F.col("_s.deleted")).select(
        "admission_id", *[F.col(f"_s.{c}").alias(c) for c in history.columns if c not in ("admission_id",
                                                                                        "version", "deleted")]
    )


STAYS_AFTER_CHANGES_BUILD_SQL = f"SELECT {', '.join(STAY_COLUMNS)} FROM ({STAYS_AFTER_CHANGES_SQL})"
ALCOHOL_AFTER_CHANGES_SQL = STAYS_ALCOHOL_BY_YEAR_SQL.replace(STAYS_SQL, STAYS_AFTER_CHANGES_SQL)
