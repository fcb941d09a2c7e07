"""An idempotent sink for streaming aggregates in update mode.

Each micro-batch writes the rows it changed into its own ``epoch=<id>``
folder, replacing that folder if the batch is replayed after a restart, so
a batch is never counted twice. The current result is the newest version
of every key; it includes windows still open when the stream stopped,
which an append-mode sink would withhold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _batch_writer(sink: str):
    def write(batch: DataFrame, epoch: int) -> None:
        """Replace this batch's folder, so a replayed batch is written once."""
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/epoch={epoch}")

    return write


def start_changelog(
    updates: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``updates`` (a streaming aggregate) in update mode into the changelog at ``sink``."""
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(sink))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start()


def latest_versions(spark: SparkSession, sink: str, keys: Sequence[str], schema_of: DataFrame | None = None) -> DataFrame:
    """The newest row of every key in the changelog (the stream's current result).

    Before any batch has written, the result is empty (with ``schema_of``'s columns).
    """
    try:
        log = spark.read.parquet(sink)
    except AnalysisException:
        if schema_of is None:
            raise
        return spark.createDataFrame([], schema_of.schema)
    values = [c for c in log.columns if c not in (*keys, "epoch")]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("v"))
    out = newest.select(*keys, *[F.col("v")[c].alias(c) for c in values])
    if schema_of is not None:
        out = out.select(*schema_of.columns)
    return out
