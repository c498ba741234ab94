"""Durable sinks for streaming aggregates that late rows keep updating.

An aggregate without a watermark runs in update mode: each micro-batch emits
the keys whose values changed. ``KeyedLog`` appends those rows, tagged with the
batch id, to a Parquet table, and the current result is the latest row of each
key. If a batch is replayed after a failure, it writes the same rows under the
same batch id again, so the latest row per key is unchanged: the result is
exactly-once although the files are appended at least once.

The log is compacted as it grows. Batches go to numbered blocks, and each block
begins with the latest row of every key so far. A reader needs the last two
blocks only, the newest of which may still be in the making; older ones can be
retired by the storage's lifecycle rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "_batch_id"
#: Batches of one block.
BLOCK_BATCHES = 100


class KeyedLog:
    """An append-only log of updated rows, read back as the latest row per key."""

    def __init__(self, path: str, keys: Sequence[str], block_batches: int | None = None):
        self.path = path
        self.keys = list(keys)
        self.block_batches = block_batches or BLOCK_BATCHES

    def _append(self, rows: DataFrame, block: int) -> None:
        rows.write.mode("append").parquet(f"{self.path}/block={block}")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        block, nth = divmod(batch_id, self.block_batches)
        if block and not nth:
            self._append(self._latest(batch.sparkSession.read.parquet(f"{self.path}/block={block - 1}")), block)
        self._append(batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")), block)

    def create(self, spark: SparkSession, updates: DataFrame) -> None:
        """Write an empty table with the log's schema, so it can be read before
        the first batch arrives."""
        empty = spark.createDataFrame([], updates.schema).withColumn(
            BATCH_COLUMN, F.lit(None).cast("bigint")
        )
        self._append(empty, 0)

    def start(
        self,
        spark: SparkSession,
        updates: DataFrame,
        checkpoint: str,
        available_now: bool = True,
        processing_time: str | None = None,
    ) -> StreamingQuery:
        """Run the update-mode aggregate ``updates`` into this log."""
        self.create(spark, updates)
        writer = (
            updates.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self.write_batch)
        )
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def _latest(self, log: DataFrame) -> DataFrame:
        """The latest row of every key in ``log``, with its batch id."""
        values = [c for c in log.columns if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest row of every key."""
        log = spark.read.parquet(self.path)
        newest = max(int(f.rpartition("/block=")[2].partition("/")[0]) for f in log.inputFiles())
        return self._latest(log.where(F.col("block") >= newest - 1).drop("block")).drop(BATCH_COLUMN)
