"""The latest value of every stage gauge, kept up to date from the sample stream.

State is one row per (job, instance, metric): the max of (ts, value), so a
late sample older than the one held never replaces it, and the state is
restored from the checkpoint on restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.operators.monitoring import SERIES
from meterlake.streaming.changelog import latest_versions, start_changelog


def gauge_latest_updates(stream: DataFrame) -> DataFrame:
    """Running latest (ts, value) per series of a sample stream."""
    latest = stream.groupBy(*SERIES).agg(F.max(F.struct("ts", "value")).alias("latest"))
    return latest.select(*SERIES, F.col("latest.ts").alias("ts"), F.col("latest.value").alias("value"))


def maintain_gauge_latest(
    spark: SparkSession,
    source: str,
    schema: StructType,
    sink: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    file_glob: str = "*.parquet",
) -> DataFrame:
    """Process what the source folder holds, then return the latest sample per series."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    updates = gauge_latest_updates(reader.parquet(source))
    start_changelog(updates, sink, checkpoint).awaitTermination()
    return latest_versions(spark, sink, SERIES, schema_of=updates)
