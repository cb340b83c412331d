"""Launch options of the ride job, pinned to its checkpoint.

The first launch stores its options beside the checkpoint.  A restart on the
same checkpoint reuses the stored backlog cutoff (not the restart time) and
refuses a different window length, deduplication mode or subscription,
which would need a new checkpoint.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from ridepulse.sources.messages import LIVE

OPTIONS_FOLDER = "ride_job_options"
_PINNED = ("subscription", "window_seconds", "deduplicate")


@dataclass(frozen=True)
class JobOptions:
    subscription: str = LIVE
    window_seconds: int = 3600
    deduplicate: bool = False
    archive: bool = False
    # Backlog purge: skip everything published before this UTC instant.
    start_at: str | None = None
    # Watermark delay: how long after a window ends late messages still count.
    delay_seconds: float = 20.0
    # How long after its first delivery a redelivered copy of a message is recognised.
    redelivery_seconds: float = 86_400.0
    max_files_per_trigger: int | None = None
    # Names this job's folders in its target tables; made up at the first launch.
    job_id: str = ""


def _stored(spark: SparkSession, folder: str) -> dict | None:
    try:
        row = spark.read.text(folder, wholetext=True).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return json.loads(row.value) if row else None


def pin(spark: SparkSession, checkpoint: str, options: JobOptions) -> JobOptions:
    """Options to run with: stored ones on a restart, else ``options``, stored."""
    folder = f"{checkpoint}/{OPTIONS_FOLDER}"
    if stored := _stored(spark, folder):
        for name in _PINNED:
            if stored[name] != getattr(options, name):
                raise ValueError(
                    f"checkpoint {checkpoint} was started with {name}={stored[name]!r}; "
                    "changing it needs a new checkpoint"
                )
        return dataclasses.replace(options, start_at=stored["start_at"], job_id=stored["job_id"])
    pinned = dataclasses.replace(options, job_id=uuid.uuid4().hex[:12])
    spark.createDataFrame([(json.dumps(dataclasses.asdict(pinned)),)], "value string").coalesce(1).write.mode("append").text(folder)
    return pinned
