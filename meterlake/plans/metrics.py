"""Stage gauges: each stage run appends its figures to the metrics table.

A metrics failure is logged and swallowed, never failing the stage.
"""

from __future__ import annotations

import logging
import socket
from collections.abc import Mapping
from datetime import datetime, timezone

from meterlake.schema import METRIC_SAMPLE_SCHEMA, METRICS_TABLE
from meterlake.sources.lake import Lake

log = logging.getLogger(__name__)


def default_instance() -> str:
    """The deployment name recorded with each gauge: this host's name."""
    return socket.gethostname()


def push_gauges(
    lake: Lake,
    job: str,
    gauges: Mapping[str, float],
    instance: str | None = None,
    ts: datetime | None = None,
) -> bool:
    """Append one sample per gauge, all sharing ``ts``; returns False if the push failed."""
    at = ts or datetime.now(timezone.utc)
    who = instance or default_instance()
    rows = [(at, job, who, name, float(value)) for name, value in gauges.items()]
    try:
        lake.append(lake.spark.createDataFrame(rows, METRIC_SAMPLE_SCHEMA), *METRICS_TABLE, in_place=True)
        return True
    except Exception:
        log.exception("could not push gauges of %s", job)
        return False
