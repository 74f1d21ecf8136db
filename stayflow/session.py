"""A session configured for the library's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_session(master: str | None = None, shuffle_partitions: int | None = None,
                app_name: str = "stayflow", partition_bytes: str | None = None) -> SparkSession:
    """Get or create a session with adaptive execution (partition coalescing
    and skew-join splitting) on and UTC time.

    On a cluster, leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` to the data (about 128 MB to 256 MB per partition
    after the rollup), and let adaptive execution coalesce small ones.
    ``partition_bytes`` (for example ``"256m"``) sets both the target size of
    scan splits and adaptive execution's advisory shuffle partition size.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        # checkpoints go once nothing refers to them
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if partition_bytes:
        builder = (builder.config("spark.sql.files.maxPartitionBytes", partition_bytes)
                   .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", partition_bytes))
    return builder.getOrCreate()
