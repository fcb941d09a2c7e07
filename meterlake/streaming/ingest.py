"""Raw trip files ingested into bronze as a file stream.

The file source records every processed file in the checkpoint, and the
Parquet file sink commits each micro-batch exactly once through its own
log, so a run killed midway and restarted neither loses nor repeats rows.
The checkpoint lives inside the bronze table folder (a ``_``-prefixed
folder that table scans skip), so table and progress move together.
Files are known by their full paths, and readers see whole committed batches
only. A table that this stream writes takes rows from it alone; the daily run
loads files by :mod:`meterlake.sources.deliveries` unless it finds such a table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from meterlake.operators.audit import RunStamp, audit_stamp
from meterlake.schema import BRONZE_TRIPS, RAW_TRIP_SCHEMA
from meterlake.sources.lake import Lake


def bronze_checkpoint(lake: Lake) -> str:
    """The stream's checkpoint, kept inside the bronze trips folder."""
    return f"{lake.path(*BRONZE_TRIPS)}/_checkpoint"


def start_trip_file_ingest(
    spark: SparkSession,
    lake: Lake,
    raw_folder: str,
    stamp: RunStamp | None = None,
    schema: StructType = RAW_TRIP_SCHEMA,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Start appending new raw files, those in subfolders included, to bronze trips.

    Files count as new however old their time stamps are.
    With ``available_now`` the run processes every file present and stops;
    otherwise it keeps running, looking for new files every ``interval``.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.parquet")
    reader = reader.option("recursiveFileLookup", True).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stamped = audit_stamp(reader.parquet(raw_folder), stamp)
    return (
        stamped.writeStream.format(lake.fmt)
        .outputMode("append")
        .option("checkpointLocation", bronze_checkpoint(lake))
        .trigger(**({"availableNow": True} if available_now else {"processingTime": interval}))
        .start(lake.path(*BRONZE_TRIPS))
    )


def ingest_trip_files(
    spark: SparkSession,
    lake: Lake,
    raw_folder: str,
    stamp: RunStamp | None = None,
    max_files_per_trigger: int | None = None,
) -> int:
    """One run: process all files present, then return the rows added.

    A folder that is missing or holds no Parquet file adds nothing and makes no table.
    """
    try:
        listing = spark.read.schema("listing_only string").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True)
        if not listing.parquet(raw_folder).inputFiles():
            return 0
    except AnalysisException:
        return 0
    stamp = stamp or RunStamp()
    start_trip_file_ingest(spark, lake, raw_folder, stamp, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    # Spark keeps the progress of the last batches only, so the run's rows are counted by its id.
    return lake.read(*BRONZE_TRIPS).where(F.col("batch_id") == stamp.batch_id).count()
