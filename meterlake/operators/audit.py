"""Lineage stamping: ingestion time, source file and batch id on every row."""

from __future__ import annotations

import secrets
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.time import file_name_of_row


def new_batch_id(started: datetime) -> str:
    """``batch_<yyyyMMdd_HHmmss of the start, UTC>_<6 lowercase hex digits>``."""
    utc = started.astimezone(timezone.utc)
    return f"batch_{utc:%Y%m%d_%H%M%S}_{secrets.token_hex(3)}"


@dataclass(frozen=True)
class RunStamp:
    """The audit values shared by every row a run writes."""

    ingested_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    batch_id: str = ""

    def __post_init__(self) -> None:
        if self.ingested_at.tzinfo is None:
            object.__setattr__(self, "ingested_at", self.ingested_at.replace(tzinfo=timezone.utc))
        if not self.batch_id:
            object.__setattr__(self, "batch_id", new_batch_id(self.ingested_at))


def audit_stamp(df: DataFrame, stamp: RunStamp | None = None, source_file: str | None = None) -> DataFrame:
    """Append ``ingested_at``, ``source_file`` and ``batch_id``; drop nothing.

    ``df`` must come straight from a file scan when ``source_file`` is not
    given: the name is then taken per row from the scan's file metadata.
    A lookup read from one known file passes its name as ``source_file``.
    """
    stamp = stamp or RunStamp()
    name = F.lit(source_file) if source_file is not None else file_name_of_row()
    return df.withColumns(
        {
            "ingested_at": F.lit(stamp.ingested_at).cast("timestamp"),
            "source_file": name,
            "batch_id": F.lit(stamp.batch_id),
        }
    )
