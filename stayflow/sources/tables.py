"""Reading the activity tables and storing derived tables.

Every reader applies the declared schema of its table, so later operators
can rely on names and types whatever the storage format gave. Stored tables
go through Spark's catalog or to a path; all writes replace earlier content.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T

from stayflow.schema import (
    CHANGE_SCHEMA,
    CLINICAL_CODE_SCHEMA,
    EPISODE_SCHEMA,
    HOSPITAL_SCHEMA,
    POSTCODE_SCHEMA,
    conform,
)
from stayflow.sources.storage import work_path

# Columns without which no episode operator can work.
EPISODE_REQUIRED = ["uri", "link_no", "cis_marker", "admission", "discharge", "admission_date"]
CHANGE_REQUIRED = ["change_id", "change_type", "received_at", "uri", "link_no", "cis_marker"]


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: a ``.parquet`` file or folder."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The episode extract with the declared 62-column schema (extra columns kept)."""
    return conform(spark.read.parquet(table_path(base_dir, "episodes")), EPISODE_SCHEMA, EPISODE_REQUIRED)


def read_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The episode change feed with its declared schema."""
    return conform(spark.read.parquet(table_path(base_dir, "episode_changes")), CHANGE_SCHEMA, CHANGE_REQUIRED)


def read_hospitals(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(base_dir, "hospitals")), HOSPITAL_SCHEMA, ["location"])


def read_clinical_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform(
        spark.read.parquet(table_path(base_dir, "clinical_codes")), CLINICAL_CODE_SCHEMA, ["code", "scheme"]
    )


def read_postcodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform(spark.read.parquet(table_path(base_dir, "postcode_directory")), POSTCODE_SCHEMA, ["postcode"])


def preview_columns(df: DataFrame) -> T.StructType:
    """A table's columns and types, read from metadata only (no rows are scanned)."""
    return df.limit(0).schema


def save_table(spark: SparkSession, writer: DataFrameWriter, name: str) -> None:
    """Save a table in the catalog, replacing any table of that name.

    A catalog that ends with its session leaves the tables' folders behind. If the
    table's place is taken by a folder that this catalog doesn't know, that folder
    stays as it is, and the table gets a new one on the shared storage.
    """
    writer = writer.mode("overwrite")
    try:
        writer.saveAsTable(name)
    except PySparkException as error:
        if error.getCondition() != "LOCATION_ALREADY_EXISTS":
            raise
        writer.option("path", work_path(spark, "tables", f"{name}-{uuid.uuid4().hex}")).saveAsTable(name)


def store_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Store ``df`` as catalog table ``name``, replacing any table of that name."""
    save_table(df.sparkSession, df.write.format(fmt), name)


def store_bucketed(df: DataFrame, name: str, key: list[str], buckets: int, fmt: str = "parquet") -> None:
    """Store ``df`` as catalog table ``name`` hash-bucketed and sorted on ``key``.

    Episodes stored bucketed on the stay key are already partitioned the way
    the stay rollup and every per-stay aggregation need, so reading them back
    with ``spark.table`` plans those aggregations without a shuffle.
    """
    save_table(df.sparkSession, df.write.format(fmt).bucketBy(buckets, *key).sortBy(*key), name)


def list_tables(spark: SparkSession, database: str | None = None) -> list[str]:
    """Names of the tables in ``database`` (the current one by default)."""
    return [t.name for t in spark.catalog.listTables(database)]


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop catalog table ``name`` if it exists."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a relational table in ``num_partitions`` parallel range slices of
    ``partition_column``. Each slice is one task with its own connection, so the
    read scales with the cluster instead of funnelling through one cursor."""
    reader = spark.read.format("jdbc").options(
        url=url,
        dbtable=table,
        partitionColumn=partition_column,
        lowerBound=str(lower_bound),
        upperBound=str(upper_bound),
        numPartitions=str(num_partitions),
        fetchsize="10000",
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
