"""Where stored tables, checkpoints and stream state live.

Everything goes under the shared folder the session names in
``spark.checkpoint.dir``. A cluster must set one; a local session without it uses
the catalog's warehouse folder. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Narrow rows that are sent to every task (about 100 MB); more are joined by a shuffle.
SENT_ROWS = 2_000_000


def shared_dir(spark: SparkSession) -> str:
    """The session's shared folder for stored state."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        base = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "_stayflow")
    return base.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    return posixpath.join(shared_dir(spark), *parts)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder; keeps one the
    session already set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = posixpath.join(shared_dir(spark), "checkpoints")
    sc.setCheckpointDir(path)
    return path


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def path_exists(spark: SparkSession, path: str) -> bool:
    files, where = _file_system(spark, path)
    return files.exists(where)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself in this session."""
    files, where = _file_system(spark, path)
    files.delete(where, True)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and cut its lineage, so
    later steps survive lost executors and no longer depend on the inputs."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sent(rows: DataFrame) -> DataFrame:
    """Narrow rows, written out, for a join with a wide table: sent to every task if
    their number allows it, so that the wide table isn't shuffled; else joined by a
    shuffle in which only these rows are held in memory and the wide ones aren't sorted."""
    rows = materialise(rows)
    return F.broadcast(rows) if rows.count() <= SENT_ROWS else rows.hint("shuffle_hash")
