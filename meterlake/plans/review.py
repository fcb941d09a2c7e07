"""Reviews of a stored lake: rows lost or stored too often, and trips judged anew by changed rules."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from meterlake.operators import quality
from meterlake.operators.audit import audit_stamp
from meterlake.operators.enrich import silver_trips
from meterlake.plans.stages import gold_stage, silver_stage
from meterlake.schema import BRONZE_TRIPS, BRONZE_ZONES, QUARANTINE_TRIPS, SILVER_TRIPS, ZONE_COLUMNS
from meterlake.sources.deliveries import current_trips
from meterlake.sources.files import scan_trip_files
from meterlake.sources.lake import Lake

# --- reconciliation -----------------------------------------------------------


def _digest(columns: Sequence[str]) -> list[Column]:
    """128 bits that stand for a row's values, nulls told apart by their column."""
    values = [v for c in columns for v in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]
    return [F.xxhash64(F.lit(half), *values).alias(f"__digest_{half}") for half in (1, 2)]


def row_differences(expected: DataFrame, stored: DataFrame, by: str, ignored: Sequence[str] = ()) -> DataFrame:
    """Per value of ``by``: expected_rows, stored_rows, missing_rows and surplus_rows, compared copy by copy.

    Equal rows are counted on both sides before they meet, so a row that occurs a
    million times costs no more than another. Null equals null, NaN equals NaN
    and 0.0 equals -0.0, as in any grouping. Of plain columns only a digest of
    128 bits travels: among a billion different rows two share one with a chance
    below 1e-20. Nested columns travel whole.
    """
    nested = [f.name for f in expected.schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType)) and f.name not in ignored]
    plain = [c for c in expected.columns if c not in {by, *ignored, *nested}]
    keys = [by, *nested, "__digest_1", "__digest_2"]
    sides = [df.select(by, *nested, *_digest(plain), F.lit(e).alias("__expected"), F.lit(1 - e).alias("__stored")) for df, e in ((expected, 1), (stored, 0))]
    counts = sides[0].unionByName(sides[1]).groupBy(*keys).agg(F.sum("__expected").alias("__e"), F.sum("__stored").alias("__s"))
    gap = F.col("__e") - F.col("__s")
    return counts.groupBy(by).agg(
        F.sum("__e").alias("expected_rows"),
        F.sum("__s").alias("stored_rows"),
        F.sum(F.greatest(gap, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-gap, F.lit(0))).alias("surplus_rows"),
    )


def layer_reconciliation(spark: SparkSession, lake: Lake, raw_folder: str, rules: Sequence[quality.Rule] = quality.TRIP_RULES) -> DataFrame:
    """What each raw file calls for in bronze, silver and quarantine against what is stored, zeros included."""
    raw = audit_stamp(scan_trip_files(spark, raw_folder, below=True))
    zones = lake.read(*BRONZE_ZONES).select(*ZONE_COLUMNS)
    layers = {
        "bronze": (raw, lake.read(*BRONZE_TRIPS)),
        "silver": (silver_trips(raw, zones, rules), lake.read(*SILVER_TRIPS)),
        "quarantine": (quality.quarantine_rows(raw, rules), lake.read(*QUARANTINE_TRIPS)),
    }
    parts = [row_differences(e, s, "source_file", ("ingested_at", "batch_id")).withColumn("layer", F.lit(name)) for name, (e, s) in layers.items()]
    found = reduce(DataFrame.unionByName, parts)
    # A file with rows in one layer has a line for each.
    lines = found.select("source_file").distinct().withColumn("layer", F.explode(F.array(*map(F.lit, layers))))
    counts = ("expected_rows", "stored_rows", "missing_rows", "surplus_rows")
    return lines.join(found, ["source_file", "layer"], "left").select("source_file", "layer", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


# --- changed rules --------------------------------------------------------------


def _status(rules: Sequence[quality.Rule]) -> Column:
    verdict = quality.verdict(rules)
    return F.when(verdict, "valid").when(~verdict, "rejected").otherwise("undecided")


def rejudge(spark: SparkSession, lake: Lake, rules: Sequence[quality.Rule], former: Sequence[quality.Rule] = quality.TRIP_RULES) -> DataFrame:
    """Apply changed rules to all stored trips, and report how many moved from which status to which.

    Silver, quarantine and the marts are rebuilt as a clean run with ``rules``
    would leave them; bronze stays as it is. One scan of bronze judges every trip
    by both lists. Later runs need the same rules.
    """
    judged = current_trips(lake).select(_status(former).alias("old_status"), _status(rules).alias("new_status"), quality.first_failure(rules).alias("dq_fail_reason"))
    moves = judged.groupBy("old_status", "new_status", "dq_fail_reason").agg(F.count(F.lit(1)).alias("trips"))
    silver_stage(spark, lake, rules=rules)
    gold_stage(spark, lake)
    return moves
