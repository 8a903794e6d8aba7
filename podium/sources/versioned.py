"""Folders that are only ever added to: every write lands in a new sub-folder and is committed.

A writer never deletes or overwrites files. Each write goes to a fresh sub-folder, and only
after the data is complete is a row appended to the folder's ``_commits`` table. Readers
take committed sub-folders only, so a write cut short by a failure is never seen, and a
rewrite (a rerun, or a streaming batch that Spark replays after a failure) replaces the
earlier write for readers without removing anything. Spark's file listing skips the
``_commits`` folder, whose name starts with an underscore.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"
VERSION = "version"
BATCH = "batch"
ATTEMPT = "attempt"

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("folder", T.StringType()),
        T.StructField(BATCH, T.LongType()),
        T.StructField(ATTEMPT, T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def _commit(spark: SparkSession, root: str, folder: str, batch: int | None, attempt: str) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    row = spark.createDataFrame([(folder, batch, attempt, now)], _COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{root}/{COMMITS}")


def _commits(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(f"{root}/{COMMITS}")
    except AnalysisException:
        return None


def write_version(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Run ``write(folder)`` into a new version folder under ``root``, commit it and return it."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    attempt = f"{stamp}-{uuid.uuid4().hex[:8]}"
    folder = f"{root.rstrip('/')}/{VERSION}={attempt}"
    write(folder)
    _commit(spark, root.rstrip("/"), folder, None, attempt)
    return folder


def current_version(spark: SparkSession, root: str) -> str:
    """The folder of the latest committed version under ``root``."""
    commits = _commits(spark, root.rstrip("/"))
    row = None if commits is None else commits.where(F.col(BATCH).isNull()).agg(
        F.max_by("folder", F.struct("committed_at", ATTEMPT))
    ).first()
    if row is None or row[0] is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return row[0]


def replaced(df: DataFrame, root: str) -> DataFrame:
    """``df`` written as the new current version of the table at ``root``, and read from there.

    ``df`` may itself read the version before.
    """
    spark = df.sparkSession
    folder = write_version(spark, root, lambda path: df.write.mode("errorifexists").parquet(path))
    return spark.read.schema(df.schema).parquet(folder)


class BatchLog:
    """A table written one streaming micro-batch at a time, safe for Spark's batch replays.

    Batch ``n`` is written to ``batch=n/attempt=<id>`` (optionally split further by one
    ``partition_by`` column, so readers can prune by it); a replayed batch writes a new
    attempt. Reading keeps, for every batch, its latest committed attempt.
    """

    def __init__(self, path: str, schema: T.StructType, partition_by: str | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        folder = f"{self.path}/{BATCH}={batch_id}/{ATTEMPT}={attempt}"
        writer = df.select(*self.schema.names).write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(self.partition_by)
        writer.parquet(folder)
        _commit(df.sparkSession, self.path, folder, batch_id, attempt)

    def read(self, spark: SparkSession) -> DataFrame:
        """Committed rows with their ``batch`` number (empty before the first commit)."""
        full = T.StructType(
            [*self.schema.fields, T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())]
        )
        commits = _commits(spark, self.path)
        if commits is None:
            return spark.createDataFrame([], full).drop(ATTEMPT)
        chosen = commits.where(F.col(BATCH).isNotNull()).groupBy(BATCH).agg(
            F.max_by(ATTEMPT, "committed_at").alias(ATTEMPT)
        )
        try:
            rows = spark.read.schema(full).parquet(self.path)
        except AnalysisException:
            return spark.createDataFrame([], full).drop(ATTEMPT)
        return rows.join(chosen, [BATCH, ATTEMPT], "left_semi").drop(ATTEMPT)
