"""Record-level steps of the ride job: status filters and the processing stamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.functions.timecols import instant

# Status values the job counts; matched exactly (case, spaces and invisible
# characters matter).
KEPT_STATUSES = ("pickup", "dropoff")
PICKUP = "pickup"
DROPOFF = "dropoff"
# The statuses a well-formed ride message can carry.
KNOWN_STATUSES = ("pickup", "enroute", "dropoff")

def is_kept(status: Column | str = "ride_status") -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(col.isin(*KEPT_STATUSES), F.lit(False))


def filter_status(records: DataFrame) -> DataFrame:
    """Keep records whose status is exactly ``pickup`` or ``dropoff``."""
    return records.where(is_kept())


def filter_pickups(records: DataFrame) -> DataFrame:
    """Keep pickups only: the records whose passengers are counted."""
    return records.where(F.col("ride_status") == F.lit(PICKUP))


def processing_stamp(clock: datetime | str | None = None) -> Column:
    """The processing time truncated to whole seconds, UTC.

    ``clock`` fixes the instant (for reproducible runs); by default the
    current time of the query is used.
    """
    now = F.current_timestamp() if clock is None else instant(clock)
    return F.date_trunc("second", now)


def stamp_processed(records: DataFrame, clock: datetime | str | None = None) -> DataFrame:
    """Archive rows: the four record fields plus ``processed``."""
    return records.select(
        "ride_id", "timestamp", "ride_status", "passenger_count",
        processing_stamp(clock).alias("processed"),
    )
