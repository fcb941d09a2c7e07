"""Declarative quality rules and the three-way split of trip records.

A :class:`Rule` is a predicate that holds for a good row, the reason recorded
when it is false, and the column whose null leaves it undecided. One ordered
rule list drives everything: the verdict (the three-valued AND of all rules),
the first failing reason, the valid / rejected / unclassified split and the
run statistics. Rules are SQL expressions, so the verdict stays inside
whole-stage codegen and the comparisons reach the Parquet scan as filters.

Three-valued logic matters: a rule over a null is unknown, not false. A row
with no false rule but an unknown one is neither valid nor rejected; by
default it lands in neither table (it is counted as unclassified), and the
strict split quarantines it with a ``null_<column>`` reason instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numeric import percent


@dataclass(frozen=True)
class Rule:
    """A row-level check: ``condition`` is true for a good row."""

    reason: str
    condition: str
    column: str | None = None

    def passes(self) -> Column:
        """The condition as a Column: true, false, or null when undecided."""
        return F.expr(self.condition)


# The seven trip rules, in reason-priority order.
TRIP_RULES: tuple[Rule, ...] = (
    Rule("null_pickup_datetime", "tpep_pickup_datetime IS NOT NULL", "tpep_pickup_datetime"),
    Rule("null_dropoff_datetime", "tpep_dropoff_datetime IS NOT NULL", "tpep_dropoff_datetime"),
    Rule("dropoff_before_pickup", "tpep_dropoff_datetime > tpep_pickup_datetime", "tpep_dropoff_datetime"),
    Rule("zero_or_negative_distance", "trip_distance > 0", "trip_distance"),
    Rule("negative_fare", "fare_amount >= 0", "fare_amount"),
    Rule("negative_total_amount", "total_amount >= 0", "total_amount"),
    Rule("zero_or_negative_passengers", "passenger_count > 0", "passenger_count"),
)

VALID = "dq_valid"
REASON = "dq_fail_reason"


def verdict(rules: Sequence[Rule] = TRIP_RULES) -> Column:
    """True when every rule holds, false when any fails, null otherwise."""
    return reduce(lambda a, b: a & b, [r.passes() for r in rules])


def first_failure(rules: Sequence[Rule] = TRIP_RULES) -> Column:
    """Reason of the first false rule in order; unknown rules are passed over."""
    return F.coalesce(*[F.when(~r.passes(), F.lit(r.reason)) for r in rules])


def first_undecided(rules: Sequence[Rule] = TRIP_RULES) -> Column:
    """``null_<column>`` for the first rule that is unknown, in order."""
    return F.coalesce(
        *[F.when(r.passes().isNull(), F.lit(f"null_{r.column}")) for r in rules if r.column]
    )


def rule_verdict(df: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Every row with ``dq_valid`` and ``dq_fail_reason`` appended."""
    return df.withColumns({VALID: verdict(rules), REASON: first_failure(rules)})


def valid_rows(df: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Rows whose verdict is true; columns unchanged."""
    return df.where(verdict(rules))


def rejected_rows(df: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Rows with at least one false rule, labelled with the first one."""
    return df.where(~verdict(rules)).withColumn(REASON, first_failure(rules))


def unclassified_rows(df: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Rows with no false rule and at least one unknown rule; columns unchanged."""
    return df.where(verdict(rules).isNull())


def strict_rejects(df: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """Every row that is not valid: false rules first, else the first undecided column."""
    not_valid = ~F.coalesce(verdict(rules), F.lit(False))
    reason = F.coalesce(first_failure(rules), first_undecided(rules))
    return df.where(not_valid).withColumn(REASON, reason)


def quarantine_rows(df: DataFrame, rules: Sequence[Rule] = TRIP_RULES, strict: bool = False) -> DataFrame:
    """The rows the quarantine table stores: rejects, or every non-valid row when strict."""
    return strict_rejects(df, rules) if strict else rejected_rows(df, rules)


def reason_breakdown(rejected: DataFrame) -> DataFrame:
    """Rejected rows per reason, largest first."""
    return (
        rejected.groupBy(REASON)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc(REASON))
    )


def split_counts(rules: Sequence[Rule] = TRIP_RULES) -> list[Column]:
    """Aggregate columns counting total, valid, rejected and unclassified rows in one pass."""
    v = verdict(rules)
    return [
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(v).alias("valid_records"),
        F.count_if(~v).alias("invalid_records"),
        F.count_if(v.isNull()).alias("unclassified_records"),
    ]


def run_stats(df: DataFrame, rules: Sequence[Rule] = TRIP_RULES) -> DataFrame:
    """One row: input, valid, rejected and unclassified counts and the rejected percentage."""
    counts = df.agg(*split_counts(rules))
    rate = F.coalesce(percent(F.col("invalid_records"), F.col("total_records")), F.lit(0.0))
    return counts.withColumn("invalid_rate_pct", rate)
