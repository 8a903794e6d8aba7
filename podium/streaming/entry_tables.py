"""Entry tables that deliveries keep flowing into.

``EntryTable`` is a lasting table: it starts from given entries, and deliveries are appended by
batch runs and by a stream, in any mixture. ``DeliveredEntries`` holds, for each entry, the one delivered
row that counts now; a newer delivery can undo it. Neither rewrites the entries it starts from.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.plans.deliveries import latest_delivered
from podium.plans.revisions import ENTRY_KEY
from podium.schema import ENTRIES_SCHEMA, ENTRY_COLUMNS
from podium.sources.result_files import delivery_marks, judge_lines
from podium.sources.versioned import BATCH, BatchLog, current_version, replaced
from podium.streaming.result_stream import DELIVERY, JUDGED_SCHEMA, DeliveryJudge, file_bucket, latest_invalid_rows, latest_valid_rows, start_judging
from podium.streaming.sinks import UpsertTable

KEY_BUCKETS = 64


class EntryTable:
    """The entry table under ``root``, with the file and line that each appended row came from.

    Each load is one folder that holds the judged lines together with a row per delivery, and
    counts once it is committed. So a load that fails halfway leaves nothing, and one that is
    repeated finds its deliveries there.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._loads = BatchLog(f"{self.root}/loads", JUDGED_SCHEMA)
        self._stream = DeliveryJudge(f"{self.root}/stream")

    def start(self, entries: DataFrame) -> None:
        """Begins the table with these entries, unless it has begun already."""
        try:
            current_version(self.spark, f"{self.root}/start")
        except FileNotFoundError:
            replaced(entries.select(*ENTRY_COLUMNS), f"{self.root}/start")

    def append(self, lines: DataFrame) -> None:
        """Takes in the deliveries that no load has taken in yet. Each must be whole."""
        new = lines.join(self._loaded(self.spark), DELIVERY, "left_anti")
        if not new.isEmpty():
            judged = judge_lines(new).unionByName(delivery_marks(new))
            self._loads.write(judged.withColumn("bucket", file_bucket(F.col("file_name"))), time.time_ns())

    def follow(self, lines: DataFrame, available_now: bool = True):
        """Starts appending the deliveries that arrive in a stream of lines, in any order; returns the running query."""
        return start_judging(lines, f"{self.root}/stream", f"{self.root}/checkpoint", available_now, loaded=self._loaded)

    def _loaded(self, spark: SparkSession) -> DataFrame:
        return self._loads.read(spark).where("line_no = 0").select(*DELIVERY).distinct()

    def _judged(self) -> DataFrame:
        return self._loads.read(self.spark).unionByName(self._stream.judged.read(self.spark)).drop(BATCH, "bucket")

    def read(self) -> DataFrame:
        """The first entries, and the valid rows of each file's latest delivery with their ``file_name`` and ``line_no``."""
        first = self.spark.read.schema(ENTRIES_SCHEMA).parquet(current_version(self.spark, f"{self.root}/start"))
        origin = {"file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("int")}
        return first.withColumns(origin).unionByName(latest_valid_rows(self._judged()))

    def quarantine(self) -> DataFrame:
        """The invalid lines of each file's latest delivery, with the reason."""
        return latest_invalid_rows(self._judged().unionByName(self._stream.parked(self.spark)))


class DeliveredEntries:
    """For each delivered entry, the row that counts now; kept up to date as deliveries are judged.

    A micro-batch changes the entries in its own rows, and those that an earlier delivery of the same
    files held. Only these are looked up again, among the delivered rows in their buckets.
    """

    def __init__(self, root: str):
        root = root.rstrip("/")
        fields = [T.StructField("line_no", T.IntegerType()), *ENTRIES_SCHEMA.fields, T.StructField("key_bucket", T.IntegerType())]
        deliveries = [JUDGED_SCHEMA[c] for c in DELIVERY]
        self._deliveries = BatchLog(f"{root}/deliveries", T.StructType(deliveries))
        self._rows = BatchLog(f"{root}/rows", T.StructType([*deliveries, *fields]), partition_by="key_bucket")
        self._entries = UpsertTable(f"{root}/entries", ENTRY_KEY, T.StructType([*(ENTRIES_SCHEMA[c] for c in ENTRY_KEY), T.StructField("row", ENTRIES_SCHEMA)]))

    def update(self, spark: SparkSession, judged: BatchLog, batch_id: int) -> None:
        history = judged.read(spark).where(F.col(BATCH) <= batch_id)
        new = history.where(F.col(BATCH) == batch_id)
        self._deliveries.write(new.select(*DELIVERY).distinct(), batch_id)
        bucket = F.pmod(F.xxhash64(*ENTRY_KEY), F.lit(KEY_BUCKETS)).cast("int")
        self._rows.write(new.where("reason is null").withColumn("key_bucket", bucket), batch_id)

        deliveries = self._deliveries.read(spark).where(F.col(BATCH) <= batch_id)
        latest = deliveries.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
        files = new.select("file_name", "bucket").distinct()
        file_buckets = [r.bucket for r in files.select("bucket").distinct().collect()]  # a few small numbers
        touched = history.where(F.col("bucket").isin(file_buckets) & F.col("reason").isNull()).join(files.select("file_name"), "file_name", "left_semi")
        keys = touched.select(*ENTRY_KEY, bucket.alias("key_bucket")).distinct()
        key_buckets = [r.key_bucket for r in keys.select("key_bucket").distinct().collect()]
        rows = self._rows.read(spark).where((F.col(BATCH) <= batch_id) & F.col("key_bucket").isin(key_buckets))
        rows = rows.join(keys, ENTRY_KEY, "left_semi").join(latest, DELIVERY, "left_semi").withColumn("reason", F.lit(None))
        found = latest_delivered(rows).select(*ENTRY_KEY, F.struct(*ENTRY_COLUMNS).alias("row"))
        self._entries.write_batch(keys.drop("key_bucket").join(found, ENTRY_KEY, "left"), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """The delivered rows that count, one per entry."""
        return self._entries.read(spark).where("row is not null").select("row.*")
