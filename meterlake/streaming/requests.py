"""API request metrics maintained continuously from the request stream.

The stream is read in arrival order. A watermark of ``allowance`` behind
the newest request time bounds the state: a request older than that may be
left out, and a repeated delivery of a request id is dropped when it comes
within the allowance (``dropDuplicatesWithinWatermark``). The windowed
aggregates are the batch ones from :mod:`meterlake.operators.monitoring`;
their running values land in a changelog sink (see
:mod:`meterlake.streaming.changelog`), so a restart from the checkpoint
never counts a batch twice and the result includes still-open windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.operators import monitoring as mon
from meterlake.streaming.changelog import latest_versions, start_changelog

DEFAULT_ALLOWANCE = "6 hours"


def request_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
    file_glob: str = "*.parquet",
) -> DataFrame:
    """Request rows from Parquet files arriving in the folder ``source`` that match ``file_glob``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def deduplicated(stream: DataFrame, allowance: str = DEFAULT_ALLOWANCE, key: str = "request_id") -> DataFrame:
    """Watermarked stream with repeated deliveries of a request id dropped."""
    return stream.withWatermark("ts", allowance).dropDuplicatesWithinWatermark([key])


def request_rate_updates(
    stream: DataFrame,
    allowance: str = DEFAULT_ALLOWANCE,
    size_s: int = 60,
    slide_s: int = 15,
    labels: Sequence[str] = ("method", "handler", "status_code"),
) -> DataFrame:
    """Running request counts per sliding window and label set."""
    counted = (
        mon.with_window(deduplicated(stream, allowance), size_s, slide_s)
        .groupBy("window", *labels)
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *labels,
        "requests",
        (F.col("requests") / F.lit(float(size_s))).alias("rate_per_sec"),
    )


def error_rate_updates(
    stream: DataFrame, allowance: str = DEFAULT_ALLOWANCE, size_s: int = 300, slide_s: int = 15
) -> DataFrame:
    """Running request and 5xx counts per sliding window."""
    is_error = F.col("status_code").between(500, 599)
    counted = (
        mon.with_window(deduplicated(stream, allowance), size_s, slide_s)
        .groupBy("window")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(is_error).alias("errors"))
    )
    pct = F.col("errors").cast("double") * F.lit(100.0) / F.col("requests").cast("double")
    return counted.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "requests",
        "errors",
        pct.alias("error_rate_pct"),
    )


def latency_quantile_updates(
    stream: DataFrame,
    allowance: str = DEFAULT_ALLOWANCE,
    size_s: int = 300,
    slide_s: int = 15,
    accuracy: int = 10_000,
) -> DataFrame:
    """Running sketch quantiles of durations per sliding window."""
    timed = deduplicated(stream, allowance).where(F.col("duration_seconds").isNotNull())
    qs = F.array(*[F.lit(q) for q in mon.QUANTILES])
    grouped = (
        mon.with_window(timed, size_s, slide_s)
        .groupBy("window")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.percentile_approx(F.col("duration_seconds"), qs, accuracy).alias("q"),
        )
    )
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "requests",
        F.col("q")[0].cast("double").alias("p50_seconds"),
        F.col("q")[1].cast("double").alias("p95_seconds"),
    )


UPDATES = {
    "request_rate": (request_rate_updates, ("window_start", "method", "handler", "status_code")),
    "error_rate": (error_rate_updates, ("window_start",)),
    "latency_quantiles": (latency_quantile_updates, ("window_start",)),
}


def maintain(
    spark: SparkSession,
    metric: str,
    source: str,
    schema: StructType,
    sink: str,
    checkpoint: str,
    allowance: str = DEFAULT_ALLOWANCE,
    max_files_per_trigger: int | None = None,
    file_glob: str = "*.parquet",
) -> DataFrame:
    """Process what the source folder holds (``availableNow``), then return the current result."""
    build, keys = UPDATES[metric]
    updates = build(request_stream(spark, source, schema, max_files_per_trigger, file_glob), allowance)
    start_changelog(updates, sink, checkpoint).awaitTermination()
    return latest_versions(spark, sink, keys, schema_of=updates)
